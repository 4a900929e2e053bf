"""Parsing, validating and storing click events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from streamlens.batch import erasure, lake_upkeep, validation
from streamlens.functions.clock import utc_date
from streamlens.operators.payloads import EVENT_FIELDS, parse_click_events, value_bytes
from streamlens.plans.workspace import new_table, replay_clicks
from streamlens.schemas import MESSAGE_ID
from streamlens.sinks.base import Batch
from streamlens.sources.indexes import FolderIndexes
from streamlens.sources.tables import load_table
from streamlens.storage import create_scratch_dir
from streamlens.streaming import lake, landing
from streamlens.streaming.replay import CrashOnce


def click_events_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every click message into a typed event with both broker time and event time."""
    events = parse_click_events(load_table(spark, data_dir, "click_messages"))
    return events.select(*MESSAGE_ID, *EVENT_FIELDS, "broker_ts")


def click_message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined click messages with the reason and whether the totals included them."""
    messages = load_table(spark, data_dir, "click_messages")
    valid = new_table(spark)
    quarantine = new_table(spark)
    validation.validate_clicks(messages, valid, quarantine, Batch("validation"))
    return quarantine.read().select(*MESSAGE_ID, "reason", "counted")


def click_lake_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream parsed clicks into a date-partitioned lake table across a restart and read it back."""
    lake_path = create_scratch_dir(spark).path
    replay_clicks(spark, data_dir, lake.start_click_lake, lake_path).with_restart()
    return lake.read_lake_events(spark, lake_path)


def click_fanout_exactly_once(
    spark: SparkSession, data_dir: str, drill: bool = True
) -> DataFrame:
    """Fan out one stream to three sinks and return their row and byte counts per daily batch.

    If ``drill`` is set, inject a crash between two of the writes of the second batch.
    """
    sinks = {
        "click": CrashOnce(new_table(spark), batch_number=1 if drill else None),
        "other": new_table(spark),
        "rejected": new_table(spark),
    }
    replay_clicks(
        spark, data_dir, landing.start_click_fanout, *sinks.values()
    ).day_by_day()
    sink_dfs = (
        sink.read().withColumn("sink", lit(name)) for name, sink in sinks.items()
    )
    return (
        reduce(DataFrame.union, sink_dfs)
        .groupBy("batch_id", "sink")
        .agg(count("*").alias("row_count"), F.sum(value_bytes()).alias("value_bytes"))
    )


def click_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the click stream, including duplicates that arrive after a restart."""
    deduped = new_table(spark)
    missing_ts = new_table(spark)
    replay_clicks(
        spark, data_dir, landing.start_click_dedup, deduped, missing_ts
    ).with_restart()
    return deduped.read()


def daily_totals_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily page totals from weekly loads, rerunning the last to exercise idempotency."""
    events = load_table(spark, data_dir, "click_archive")
    totals = new_table(spark)
    totals.open(lake_upkeep.daily_totals_layout())
    weeks = lake_upkeep.list_received_weeks(events)
    for week in weeks + weeks[-1:]:
        lake_upkeep.merge_weekly_load(events, week, totals)
    return totals.read()


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase bot accounts and report the deletions per lake partition and index."""

    def build_store(table: str, partition_col: Column) -> FolderIndexes:
        df = load_table(spark, data_dir, table).withColumn(
            "index_name", partition_col.cast("string")
        )
        index_names = [name for (name,) in df.select("index_name").distinct().collect()]
        store = FolderIndexes(spark, create_scratch_dir(spark).path)
        store.load(df, index_names, Batch("restore"))
        return store

    accounts = load_table(spark, data_dir, "user_accounts")
    is_bot = col("is_bot").eqNullSafe(True)
    return erasure.erase_accounts(
        leaving=accounts.filter(is_bot),
        staying=accounts.filter(~is_bot),
        by_user={
            "lake": build_store("click_archive", utc_date("received_at")),
            "snapshots": build_store("click_snapshots", utc_date("processed_at")),
        },
        by_email={"profiles": build_store("profile_documents", col("index_name"))},
    ).report
