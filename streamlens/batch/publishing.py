"""Publishing stored rows to a topic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, map_from_arrays, zeroifnull

from streamlens.operators.payloads import (
    EVENT_FIELDS,
    parse_click_events,
    click_payload,
)
from streamlens.operators.ranges import merge_ranges
from streamlens.operators.routing import ByKey, RoundRobin, SamePartition
from streamlens.schemas import MESSAGE_ID
from streamlens.sinks.base import Batch
from streamlens.sources.topics import RANGE_COLUMNS, PlannedRead, Topics
from streamlens.storage import (
    Location,
    materialize,
    materialize_with_metrics,
    short_lived_scratch,
)

# Maximum offset ranges a source may collect on the driver per read. All ranges are still read.
RANGES_PER_READ = 512

_MESSAGE_COLUMNS = ("msg_key", "msg_value", "broker_ts")


class DeliveryError(RuntimeError):
    """Raised when a topic's contents do not match what was published to it."""


def build_lineage_headers(*columns: str) -> Column:
    """Build message headers from the given columns so a message can be traced to its source."""
    values = array(*(col(name).cast("string") for name in columns))
    return map_from_arrays(lit(list(columns)), values).alias("headers")


def origin(name: str) -> Column:
    """Return the integer that :func:`build_lineage_headers` stored in the header ``name``."""
    return col("headers")[name].cast("long").alias(name)


def check_topic_size(topics: Topics, topic: str, expected: int) -> None:
    """Raise :class:`DeliveryError` unless the topic contains exactly ``expected`` messages."""
    actual = topics.read(topic).count()
    if actual != expected:
        raise DeliveryError(
            f"{expected} messages were published, but {topic} holds {actual}"
        )


@dataclass(frozen=True)
class DeliveryLog:
    """Tracks sent batches with marker files to prevent duplicate deliveries.

    A batch can be sent twice only after a crash between sending to Kafka and writing the marker.
    """

    folder: Location

    def once(self, batch: Batch, send: Callable[[], int]) -> None:
        """Call ``send`` and record the message count it returns, unless ``batch`` has a marker."""
        marker = self.folder / f"{batch.writer}_{batch.number}.sent"
        if not marker.exists():
            marker.create_text(str(send()))

    def messages(self) -> int:
        """Return the total message count across all recorded deliveries."""
        marker_names = (name for name in self.folder.names() if name.endswith(".sent"))
        return sum(int((self.folder / name).read_text()) for name in marker_names)


def redeliver(
    requests: DataFrame,
    source: Topics,
    topic: str,
    target: Topics,
    retry_topic: str,
    delivery: str,
    checkpoint: str,
) -> None:
    """Republish the messages in the requested offset ranges to ``retry_topic``, deduplicated.

    A request has a ``partition_id``, an inclusive ``start_offset`` and an exclusive ``end_offset``;
    a null offset means unbounded. Partition, order, key and value are preserved, and the original
    offset is stored in a header. Ranges are merged first, and offsets between them are not read.
    A rerun with the same ``delivery`` name and checkpoint sends only the remaining batches.
    """
    merged_ranges = materialize(merge_ranges(requests, *RANGE_COLUMNS))
    delivery_log = DeliveryLog(
        Location(requests.sparkSession, f"{checkpoint}/deliveries")
    )

    def send_batch(read: PlannedRead, batch: Batch) -> int:
        with short_lived_scratch(requests.sparkSession):
            deduplicated = read().select(*MESSAGE_ID, *_MESSAGE_COLUMNS).distinct()
            messages, metrics = materialize_with_metrics(
                deduplicated, count=count("*"), last=zeroifnull(F.max("partition_id"))
            )
            routing = SamePartition(metrics["last"] + 1, order=["msg_offset"])
            with_headers = messages.select("*", build_lineage_headers("msg_offset"))
            target.publish(retry_topic, with_headers, batch, routing)
        return metrics["count"]

    for batch_id, read in enumerate(
        source.plan_reads(topic, merged_ranges, RANGES_PER_READ)
    ):
        batch = Batch(delivery, batch_id)
        delivery_log.once(batch, partial(send_batch, read, batch))


def publish_lines(
    lines: DataFrame,
    target: Topics,
    topic: str,
    batch: Batch,
    partitions: int = 3,
    keep_order: bool = True,
) -> None:
    """Publish each ``line_text`` unchanged, distributed round-robin across the partitions.

    The other columns give the line's position, such as file and line number, and are sent as
    headers. With ``keep_order``, lines are distributed in that order, which requires a range sort.
    """
    position_cols = [name for name in lines.columns if name != "line_text"]
    messages = lines.select(
        *position_cols,
        col("line_text").alias("msg_value"),
        build_lineage_headers(*position_cols),
    )
    target.publish(
        topic,
        messages,
        batch,
        RoundRobin(partitions, position_cols if keep_order else ()),
    )


def publish_events(
    events: DataFrame, target: Topics, topic: str, batch: Batch, partitions: int = 3
) -> None:
    """Deduplicate archived events and publish them as click payloads keyed by ``event_id``."""
    deduplicated = events.select("event_id", *EVENT_FIELDS).distinct()
    key = col("event_id").cast("string")
    messages = deduplicated.select(
        key.alias("msg_key"), click_payload().alias("msg_value")
    )
    target.publish(topic, messages, batch, ByKey(partitions))


def rekey_by_user(
    messages: DataFrame, target: Topics, topic: str, batch: Batch, partitions: int = 12
) -> None:
    """Deduplicate click messages and republish them keyed by user, in broker timestamp order.

    Values and broker timestamps are preserved. The original partition and offset become headers.
    """
    order = ("broker_ts", *MESSAGE_ID)
    key = col("user_id").cast("string").alias("msg_key")
    deduplicated = (
        parse_click_events(messages, ["user_id"])
        .select(*order, key, "msg_value")
        .distinct()
    )
    with_headers = deduplicated.select("*", build_lineage_headers(*MESSAGE_ID))
    target.publish(topic, with_headers, batch, ByKey(partitions, order))
