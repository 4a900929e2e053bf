"""Offset-based reads of a click topic: backfilling ranges and catching up lagging consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, zeroifnull
from pyspark.sql.types import StructType

from streamlens.analytics.consumers import (
    CONSUMER_PARTITION_KEY,
    get_consumer_positions,
)
from streamlens.operators.lookups import lookup_join, materialize_if_large
from streamlens.operators.payloads import EVENT_FIELDS, parse_click_events
from streamlens.operators.ranges import (
    BLOCK,
    block_of,
    in_range,
    coarse_range_filter,
    explode_ranges_by_block,
)
from streamlens.schemas import MESSAGE_ID, PARTITION
from streamlens.sinks.base import Batch, Layout, Store, write_batch
from streamlens.sinks.folders import FolderTable
from streamlens.storage import materialize

_RESULT_SCHEMA = "consumer STRING, user_id INT, new_clicks BIGINT"


def backfill(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the parsed events in each requested offset range, deduplicated per request.

    A request has a ``replay_id``, a ``partition_id``, an inclusive ``start_offset`` and an
    exclusive ``end_offset``; a null offset means unbounded. Only messages in offset blocks that
    overlap a request are parsed, each just once regardless of how many ranges cover it.
    """
    range_cols = ("msg_offset", "start_offset", "end_offset")
    join_keys = ["partition_id", BLOCK]
    messages = messages.filter(
        coarse_range_filter(requests, "partition_id", *range_cols)
    )
    ranges = materialize(
        explode_ranges_by_block(requests, messages, ["partition_id"], *range_cols)
    )
    blocks = materialize_if_large(ranges.select(*join_keys).distinct())
    with_block = messages.withColumn(BLOCK, block_of("msg_offset"))
    candidates = lookup_join(with_block, blocks, join_keys, "left_semi")
    events = (
        parse_click_events(candidates)
        .select(*MESSAGE_ID, BLOCK, *EVENT_FIELDS)
        .distinct()
    )
    matched = lookup_join(ranges, events, join_keys).filter(in_range(*range_cols))
    return matched.select("replay_id", *MESSAGE_ID, *EVENT_FIELDS)


def count_pending_clicks(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count ``new_clicks`` per consumer and user, from ``committed_offset`` to ``latest_offset``.

    The scan skips messages that every consumer has already read.
    """
    range_cols = ("msg_offset", "committed_offset", "latest_offset")
    unread = messages.filter(coarse_range_filter(ranges, "partition_id", *range_cols))
    clicks = parse_click_events(unread, ["user_id"], action="click")
    deduplicated = clicks.select(*PARTITION, "msg_offset", "user_id").distinct()
    return (
        lookup_join(deduplicated, ranges, PARTITION)
        .filter(in_range(*range_cols))
        .groupBy("consumer", "user_id")
        .agg(count("*").alias("new_clicks"))
    )


def catch_up(
    messages: DataFrame, commits: Store, offset_log: FolderTable, results: Store
) -> bool:
    """Count each consumer's unread clicks and commit offsets. Return False if none was lagging.

    A run first records its planned offset ranges in the write-ahead log ``offset_log``, then
    appends its counts to ``results``, and finally appends the new offsets to the progress log
    ``commits``. After a crash at any point, the next run completes exactly the recorded ranges.
    """
    append_counts = results.open(Layout(StructType.fromDDL(_RESULT_SCHEMA)))
    commit_log = commits.read()
    batch = Batch(
        "catch-up", commit_log.agg(zeroifnull(F.max("batch_id") + 1)).first()[0]
    )
    if not offset_log.holds(batch):
        committed = col("committed_offset")
        is_lagging = committed.isNull() | (committed < col("latest_offset"))
        pending_ranges = materialize(
            get_consumer_positions(commit_log, messages).filter(is_lagging)
        )
        if pending_ranges.isEmpty():
            return False
        write_batch(offset_log, pending_ranges, batch)

    ranges = offset_log.read_batch(batch)
    append_counts(count_pending_clicks(messages, ranges), batch)
    progress = ranges.select(
        *CONSUMER_PARTITION_KEY,
        lit(batch.number).cast("long").alias("batch_id"),
        col("latest_offset").alias("end_offset"),
        current_timestamp().alias("committed_at"),
    )
    write_batch(commits, progress, batch)
    return True
