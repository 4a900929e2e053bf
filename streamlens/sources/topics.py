"""A common read and write interface for topics backed by Kafka or by Parquet directories."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import groupby, zip_longest
from operator import itemgetter
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    current_timestamp,
    element_at,
    get,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    struct,
    transform,
    transform_values,
)

from streamlens.operators.ranges import (
    GREATEST,
    any_of,
    coarse_range_filter,
    filter_points_in_ranges,
    in_any_range,
)
from streamlens.operators.routing import RoundRobin, Routing
from streamlens.schemas import ENVELOPE, PARTITION
from streamlens.sinks.base import Batch, Store, write_batch
from streamlens.sinks.folders import Commit, CommitFolder, FolderTable, empty_dataframe
from streamlens.sources.parquet import ParquetSource
from streamlens.sources.wildcards import wildcard_regex
from streamlens.storage import Location, short_lived_scratch

Start = Literal["latest", "earliest"]
# Maps each partition to any number of half-open [start, end) offset ranges.
OffsetRanges = Mapping[int, Sequence[tuple[int, int]]]
# Columns of a DataFrame of offset ranges.
RANGE_COLUMNS = ("partition_id", "start_offset", "end_offset")
# A deferred read that does no work until it is called.
PlannedRead = Callable[[], DataFrame]

_FIRST_START = Batch("first-start")
# The Kafka connector's sentinel values for the earliest and latest offsets.
_EARLIEST, _LATEST = -2, -1


class TopicSource(Protocol):
    """A streaming source of topic messages with the ``ENVELOPE`` schema."""

    spark: SparkSession

    def stream(self, topic: str, start: Start, checkpoint: str) -> DataFrame:
        """Subscribe to one or more comma-separated topics, which may contain ``*`` wildcards.

        ``start`` applies only to the first run with a given checkpoint.
        """


class Topics(TopicSource, Protocol):
    """A topic source that also supports batch reads and publishing."""

    def read(self, topic: str, ranges: OffsetRanges | None = None) -> DataFrame:
        """Read each message currently in the topic once, optionally limited to ``ranges``."""

    def plan_reads(
        self, topic: str, ranges: DataFrame, per_read: int
    ) -> Iterator[PlannedRead]:
        """Yield deferred reads that together cover exactly the disjoint offset ``ranges``.

        Within a partition, offsets increase from one read to the next. Each read collects about
        ``per_read`` ranges to the driver.
        """

    def publish(
        self,
        topic: str,
        messages: DataFrame,
        batch: Batch,
        routing: Routing = RoundRobin(),
    ) -> None:
        """Publish each ``msg_value``, with optional ``msg_key``, ``headers`` and ``broker_ts``."""


@dataclass(frozen=True)
class Feed:
    """Input configuration for a streaming job: its ``source``, ``topic`` and ``start`` position.

    If a ``progress`` store is given, the job logs each batch's offsets to it under the name
    ``consumer``, after writing the batch's output.
    """

    source: TopicSource
    topic: str
    start: Start = "latest"
    progress: Store | None = None
    consumer: str = "streamlens"

    def __post_init__(self) -> None:
        if self.start not in ("latest", "earliest"):
            raise ValueError(
                f"start must be 'latest' or 'earliest', not {self.start!r}"
            )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on the Kafka cluster at ``servers``. Requires Spark's Kafka connector.

    ``options`` are passed to the connector. ``minPartitions`` allows more read tasks than topic
    partitions, and ``maxOffsetsPerTrigger`` limits the batch size.

    Publishing is at-least-once, and messages are timestamped when sent. A broker guarantees
    ordering only per producer, so ordered routing uses one task per topic partition.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, topic: str, start: Start, checkpoint: str) -> DataFrame:
        options = self._read_options(**_subscription(topic), startingOffsets=start)
        return _from_kafka(self.spark.readStream.load(format="kafka", **options))

    def read(self, topic: str, ranges: OffsetRanges | None = None) -> DataFrame:
        if ranges is None:
            return self._read(**_subscription(topic))
        # The connector accepts one range per partition, so read n covers the n-th range of each.
        disjoint = {
            partition: _merge_offset_ranges(bounds)
            for partition, bounds in ranges.items()
        }
        layers = (
            dict(zip(disjoint, layer)) for layer in zip_longest(*disjoint.values())
        )
        dfs = [self._read_layer(topic, layer) for layer in layers]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_dataframe(self.spark, ENVELOPE)
        )

    def plan_reads(
        self, topic: str, ranges: DataFrame, per_read: int
    ) -> Iterator[PlannedRead]:
        # A broker can seek to an offset, but the connector only accepts offsets as options.
        return (
            partial(self.read, topic, page)
            for page in _paginate_ranges(ranges, per_read)
        )

    def publish(
        self,
        topic: str,
        messages: DataFrame,
        batch: Batch,
        routing: Routing = RoundRobin(),
    ) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            **self.options,
            "topic": topic,
        }
        with short_lived_scratch(self.spark):
            if routing.order:
                positioned = routing.place(
                    _with_producer_columns(messages), sent=batch.number
                )
                partitioned = positioned.repartitionById(
                    routing.partitions, _kafka_partition()
                )
                routed = partitioned.sortWithinPartitions("to_position")
            else:
                routed = routing.assign(
                    _with_producer_columns(messages), sent=batch.number
                )
            _to_kafka(routed).write.save(format="kafka", mode="append", **options)

    def _read_layer(
        self, topic: str, ranges: Mapping[int, tuple[int, int] | None]
    ) -> DataFrame:
        starts = {
            p: bounds[0] if bounds[0] >= 0 else _EARLIEST
            for p, bounds in ranges.items()
            if bounds
        }
        ends = {
            p: bounds[1] if bounds[1] < GREATEST else _LATEST
            for p, bounds in ranges.items()
            if bounds
        }
        return self._read(
            assign=json.dumps({topic: list(starts)}),
            startingOffsets=json.dumps({topic: starts}),
            endingOffsets=json.dumps({topic: ends}),
        )

    def _read(self, **overrides: str) -> DataFrame:
        return _from_kafka(
            self.spark.read.load(format="kafka", **self._read_options(**overrides))
        )

    def _read_options(self, **overrides: str) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        return {**defaults, **self.options, **overrides}


def _paginate_ranges(ranges: DataFrame, page_size: int) -> Iterator[OffsetRanges]:
    """Collect offset ranges to the driver in ascending order, ``page_size`` at a time."""
    remaining = ranges = ranges.select(*RANGE_COLUMNS)
    while page := remaining.orderBy(*RANGE_COLUMNS).limit(page_size).collect():
        yield {
            key: [row[1:] for row in group]
            for key, group in groupby(page, itemgetter(0))
        }
        cursor = struct(*(lit(page[-1][name]).alias(name) for name in RANGE_COLUMNS))
        remaining = ranges.filter(struct(*RANGE_COLUMNS) > cursor)


def _merge_offset_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges, dropping any that contain no non-negative offset."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        elif end > max(start, 0):
            merged.append((start, end))
    return merged


def _subscription(topic: str) -> dict[str, str]:
    if "*" in topic:
        return {"subscribePattern": wildcard_regex(*topic.split(","))}
    return {"subscribe": topic}


def _kafka_partition() -> Column:
    return col("to_partition").cast("int")


def _to_kafka(routed: DataFrame) -> DataFrame:
    headers = transform_values("headers", lambda _, value: value.cast("binary"))
    return routed.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        map_entries(headers).alias("headers"),
        _kafka_partition().alias("partition"),
    )


def _from_kafka(records: DataFrame) -> DataFrame:
    def get_last_header_value(name: Column) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return element_at(matches, -1)["value"].cast("string")

    # Kafka allows duplicate header names, but map keys must be unique.
    names = array_distinct("headers.key")
    return records.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_ts"),
        col("timestampType").alias("timestamp_type"),
        map_from_arrays(names, transform(names, get_last_header_value)).alias(
            "headers"
        ),
    )


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet under ``root``, each in a file or directory named after it.

    Kafka topic dumps can be read in place. ``options`` are passed to Spark's file source, where
    ``maxBytesPerTrigger`` limits the batch size. Publishing is exactly-once.
    """

    spark: SparkSession
    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, topic: str, start: Start, checkpoint: str) -> DataFrame:
        return stream_stored_messages(self._messages(topic), start, checkpoint)

    def read(self, topic: str, ranges: OffsetRanges | None = None) -> DataFrame:
        messages = self._messages(topic).read()
        if ranges is None:
            return messages
        predicates = [
            (col("partition_id") == partition) & in_any_range("msg_offset", bounds)
            for partition, bounds in ranges.items()
        ]
        return messages.filter(any_of(predicates))

    def plan_reads(
        self, topic: str, ranges: DataFrame, per_read: int
    ) -> Iterator[PlannedRead]:
        # Parquet cannot seek to an offset, so several reads would each decode the same row groups.
        if ranges.count() > per_read:
            yield partial(self._read_joined, topic, ranges, per_read)
        else:
            yield from (
                partial(self.read, topic, page)
                for page in _paginate_ranges(ranges, per_read)
            )

    def publish(
        self,
        topic: str,
        messages: DataFrame,
        batch: Batch,
        routing: Routing = RoundRobin(),
    ) -> None:
        commit_log = CommitFolder(Location(self.spark, f"{self.root}/{topic}"))
        commits = commit_log.commits()
        if any(commit.is_of(batch) for commit in commits):
            return
        end_offsets = _end_offsets(commit_log, commits, routing.partitions)
        base_offset = get(lit(end_offsets), col("to_partition").cast("int"))
        envelope = {
            "topic": lit(topic),
            "partition_id": col("to_partition"),
            "msg_offset": base_offset + col("to_position"),
            "timestamp_type": lit(0),
        }
        with short_lived_scratch(self.spark):
            positioned = routing.place(
                _with_producer_columns(messages), sent=sum(end_offsets)
            )
            staged = commit_log.draft(
                positioned.withColumns(envelope).select(*ENVELOPE.names)
            )
        commit_log.publish(staged, Commit.of(batch, commits))

    def _read_joined(self, topic: str, ranges: DataFrame, max_gaps: int) -> DataFrame:
        """Read all ranges in one scan: skip the widest gaps, then filter exactly with a join."""
        columns = ("partition_id", "msg_offset", "start_offset", "end_offset")
        candidates = self.read(topic).filter(
            coarse_range_filter(ranges, *columns, max_gaps)
        )
        return filter_points_in_ranges(candidates, ranges, *columns)

    def _messages(self, topic: str) -> ParquetSource:
        return ParquetSource(self.spark, f"{self.root}/{topic}", ENVELOPE, self.options)


def stream_stored_messages(
    source: ParquetSource, start: Start, checkpoint: str
) -> DataFrame:
    """Stream stored messages from a ``start`` position.

    For ``latest``, each partition's end offset is saved in the checkpoint on the first run, so a
    restart does not skip messages that arrived while the job was down.
    """
    if start == "earliest":
        return source.stream()
    start_offsets = FolderTable(source.spark, f"{checkpoint}/start_offsets")
    if not start_offsets.holds(_FIRST_START):
        next_offset = (F.max("msg_offset") + 1).alias("start_offset")
        write_batch(
            start_offsets,
            source.read().groupBy(*PARTITION).agg(next_offset),
            _FIRST_START,
        )
    is_new = isnull("start_offset") | (col("msg_offset") >= col("start_offset"))
    with_start_offset = source.stream().join(start_offsets.read(), [*PARTITION], "left")
    return with_start_offset.filter(is_new).select(*ENVELOPE.names)


def _with_producer_columns(messages: DataFrame) -> DataFrame:
    """Fill in missing producer columns and cast all producer columns to the ``ENVELOPE`` types."""
    defaults = {
        "msg_key": lit(None),
        "headers": lit(None),
        "broker_ts": current_timestamp(),
    }
    provided = {
        name: col(name) for name in ("msg_value", *defaults.keys() & messages.columns)
    }
    return messages.withColumns(
        {
            name: value.cast(ENVELOPE[name].dataType)
            for name, value in (defaults | provided).items()
        }
    )


def _end_offsets(
    commit_log: CommitFolder, commits: Sequence[Commit], partitions: int
) -> list[int]:
    """Return each partition's next offset, scanning commits newest first until all are found."""
    offsets, chunk_size = {}, 1
    while commits and not offsets.keys() >= set(range(partitions)):
        by_partition = commit_log.read(ENVELOPE, commits[-chunk_size:]).groupBy(
            "partition_id"
        )
        offsets = dict(by_partition.agg(F.max("msg_offset") + 1).collect()) | offsets
        commits = commits[:-chunk_size]
        chunk_size = chunk_size * 4
    return [offsets.get(partition, 0) for partition in range(partitions)]
