"""Ingest feeds into tables, accounting for every message exactly once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    first,
    isnotnull,
    isnull,
    lit,
    when,
)

from streamlens.operators.payloads import (
    EVENT_FIELDS,
    parse_click_events,
    has_any_field,
    payload_text,
)
from streamlens.schemas import MESSAGE_ID
from streamlens.sinks.base import Batch, BatchWriter, Layout, Store
from streamlens.sinks.console import print_batch
from streamlens.sinks.folders import stage_routed_rows, sibling_tables
from streamlens.sources.logs import stream_lines
from streamlens.sources.topics import Feed
from streamlens.storage import cached
from streamlens.streaming.job import EVERY_5_SECONDS, Job


def fan_out(df: DataFrame, route: Column, stores: Mapping[str, Store]) -> BatchWriter:
    """Return a writer that appends each row and its ``batch_id`` to the store named by ``route``.

    Each batch is computed once. Sibling folder tables are staged in a single write and committed
    sequentially; other stores each read from the cached batch. If the batch fails between two
    stores, the retry writes only to the remaining ones.
    """

    def with_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("batch_id", lit(batch_id).cast("long"))

    layout = Layout(with_batch_id(df, 0).schema)
    writers = {name: store.open(layout) for name, store in stores.items()}
    tables = sibling_tables(stores)

    def write_staged(batch_df: DataFrame, batch: Batch) -> None:
        routed_df = with_batch_id(batch_df.withColumn("_route", route), batch.number)
        staged_by_route = stage_routed_rows(routed_df, "_route", tables, batch)
        for name, writer in writers.items():
            writer(staged_by_route[name], batch)

    def write_from_cache(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            for name, writer in writers.items():
                writer(
                    with_batch_id(batch_df.filter(route == name), batch.number), batch
                )

    return write_staged if tables else write_from_cache


def start_topic_tail(
    feed: Feed,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    max_rows: int | None = None,
) -> Job:
    """Print a topic's messages as they arrive, optionally limited to ``max_rows`` per batch."""
    job = Job(checkpoint, trigger)
    messages = job.follow(feed).select(
        *MESSAGE_ID, "broker_ts", payload_text().alias("payload")
    )
    return job.for_each_batch("tail", messages, partial(print_batch, max_rows=max_rows))


def start_topic_archive(
    feed: Feed, archive: str, checkpoint: str, trigger: str = EVERY_5_SECONDS
) -> Job:
    """Copy messages byte for byte into a Parquet archive partitioned by topic."""
    job = Job(checkpoint, trigger)
    return job.append_files("archive", job.follow(feed), archive, ["topic"])


def start_click_fanout(
    feed: Feed,
    clicks: Store,
    others: Store,
    rejected: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
) -> Job:
    """Route messages by action to ``clicks`` or ``others``, or to ``rejected`` if it is null."""
    job = Job(checkpoint, trigger)
    events = parse_click_events(job.follow(feed), ["action"])
    route = (
        when(col("action") == "click", "click")
        .when(isnull("action"), "rejected")
        .otherwise("other")
    )
    stores = {"click": clicks, "other": others, "rejected": rejected}
    return job.for_each_batch("fanout", events, fan_out(events, route, stores))


def start_click_dedup(
    feed: Feed,
    unique: Store,
    timeless: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
) -> Job:
    """Deduplicate events into ``unique``, regardless of how far apart the duplicates arrive.

    An event with no timestamp is indistinguishable from a resend, so its message goes to
    ``timeless``.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task. An aggregation
    combines duplicates map-side instead. It tracks the timestamps of the first and last batch that
    contained each event, and treats the event as new while they are equal.
    """
    job = Job(checkpoint, trigger)
    messages = job.follow(feed)
    deduplicated_df = (
        parse_click_events(messages)
        .filter(isnotnull("event_ts"))
        .withColumn("batch_clock", current_timestamp())
        .groupBy(*EVENT_FIELDS)
        .agg(
            *(first(name).alias(name) for name in MESSAGE_ID),
            (F.min("batch_clock") == F.max("batch_clock")).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
    write_unique = unique.open(Layout(deduplicated_df.schema, row_id=EVENT_FIELDS))
    missing_ts_df = (
        parse_click_events(messages, ["event_ts"])
        .filter(isnull("event_ts"))
        .drop("event_ts")
    )
    job.alongside(missing_ts_df, timeless.open(Layout(missing_ts_df.schema)))
    return job.for_each_batch("events", deduplicated_df, write_unique, "update")


def start_log_ingest(
    spark: SparkSession,
    log_dir: str,
    events: Store,
    quarantine: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
) -> Job:
    """Ingest each JSON Lines click log that appears under ``log_dir`` exactly once.

    Lines with at least one parseable field go to ``events``; the rest go to ``quarantine``
    unchanged. Both outputs record the source ``file``.
    """
    lines = stream_lines(spark, log_dir).withColumnRenamed("line_text", "msg_value")
    parsed_df = parse_click_events(lines).select(
        "file", *EVENT_FIELDS, when(~has_any_field(), col("msg_value")).alias("line")
    )
    write_events = events.open(Layout(parsed_df.drop("line").schema))
    write_quarantine = quarantine.open(Layout(parsed_df.select("file", "line").schema))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            write_events(batch_df.filter(isnull("line")), batch)
            write_quarantine(batch_df.filter(isnotnull("line")), batch)

    return Job(checkpoint, trigger).for_each_batch("lines", parsed_df, process_batch)


def ingest_report(
    events: DataFrame, quarantine: DataFrame, log_col: Column | str = "file"
) -> DataFrame:
    """Return the total, loaded, rejected and click counts and event time range per ``log_col``."""
    lines = events.withColumn("is_loaded", lit(True)).unionByName(quarantine, True)
    return lines.groupBy(log_col).agg(
        count("*").alias("line_count"),
        count("is_loaded").alias("loaded"),
        count_if(isnull("is_loaded")).alias("rejected"),
        count_if(col("action") == "click").alias("click_count"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
    )
