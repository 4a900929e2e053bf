"""Topic, producer and consumer monitoring, and offset-based backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streamlens.analytics import consumers, producers, topics
from streamlens.batch import catch_up, publishing
from streamlens.plans.workspace import new_table, new_topics, replay_clicks
from streamlens.sinks.base import Batch, write_batch
from streamlens.sources.tables import load_table
from streamlens.sources.topics import FolderTopics
from streamlens.storage import create_scratch_dir
from streamlens.streaming.click_totals import start_click_totals
from streamlens.streaming.replay import by_offset_range


def _load_captures(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load_table(spark, data_dir, name)
        for name in ("click_messages", "profile_messages")
    ]


def _load_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks, profiles = _load_captures(spark, data_dir)
    return clicks.union(profiles)


def _load_message_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks, profiles = map(topics.message_ledger, _load_captures(spark, data_dir))
    return clicks.union(profiles)


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each partition's message count, offset bounds, size and share of its topic."""
    return topics.summarize_partitions(_load_message_metadata(spark, data_dir))


def batch_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets and volume per click partition and five-second interval."""
    messages = load_table(spark, data_dir, "click_messages")
    return topics.build_arrival_timeline(topics.message_ledger(messages))


def trigger_interval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch sizes and added latency for five trigger intervals on the click topic."""
    messages = load_table(spark, data_dir, "click_messages")
    return topics.compare_trigger_intervals(topics.message_ledger(messages))


def scattered_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys sent to more than one partition, which breaks per-key ordering."""
    return topics.find_cross_partition_keys(_load_all_messages(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges and redelivered messages in both topics."""
    return topics.find_offset_anomalies(_load_all_messages(spark, data_dir))


def lateness_allowance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the click events per partition that would be late under five watermark delays."""
    return topics.count_late_events(load_table(spark, data_dir, "click_messages"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing observed fields and JSON types with the declared schemas."""
    return producers.detect_schema_drift(*_load_captures(spark, data_dir))


def api_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize calls, failures, delivered records and response time per endpoint and hour."""
    return producers.summarize_service_health(
        load_table(spark, data_dir, "api_responses")
    )


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a service endpoint failed five or more consecutive calls."""
    return producers.find_outages(load_table(spark, data_dir, "api_responses"))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag behind the end offset of each partition."""
    commits = load_table(spark, data_dir, "offset_commits")
    return consumers.compute_consumer_lag(commits, _load_all_messages(spark, data_dir))


def committed_batch_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume read by each committed batch and flag offset rewinds."""
    commits = load_table(spark, data_dir, "offset_commits")
    return consumers.compute_batch_volumes(
        commits, _load_message_metadata(spark, data_dir)
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag at the time of each of its commits."""
    commits = load_table(spark, data_dir, "offset_commits")
    return consumers.compute_lag_history(commits, _load_all_messages(spark, data_dir))


def consumer_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute broker-to-commit message latency per consumer and hour."""
    commits = load_table(spark, data_dir, "offset_commits")
    return consumers.compute_hourly_latency(
        commits, _load_message_metadata(spark, data_dir)
    )


def offset_range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed click events in each offset range requested for replay."""
    requests = load_table(spark, data_dir, "replay_requests")
    return catch_up.backfill(requests, load_table(spark, data_dir, "click_messages"))


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each consumer from its committed offsets and count clicks per user until caught up."""
    commits = new_table(spark)
    intents = new_table(spark)
    results = new_table(spark)
    write_batch(
        commits, load_table(spark, data_dir, "offset_commits"), Batch("captured")
    )
    messages = load_table(spark, data_dir, "click_messages")
    while catch_up.catch_up(messages, commits, intents, results):
        continue
    return results.read()


def offset_ranges_redeliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each message in the requested offset ranges once to a retry topic and read it back."""
    target = new_topics(spark)
    publishing.redeliver(
        load_table(spark, data_dir, "replay_requests"),
        FolderTopics(spark, data_dir),
        "click_messages.parquet",
        target,
        "retries",
        delivery="requests",
        checkpoint=create_scratch_dir(spark).path,
    )
    return target.read("retries").select(
        "partition_id",
        publishing.origin("msg_offset"),
        col("msg_offset").alias("new_offset"),
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    )


def click_counter_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click counter's progress log, with each batch's input and remaining lag."""
    messages = load_table(spark, data_dir, "click_messages")
    totals = new_table(spark)
    log = new_table(spark)
    backlog = new_table(spark)

    def write_backlog() -> None:
        write_batch(
            backlog,
            consumers.compute_consumer_lag(log.read(), messages),
            Batch("stopped"),
        )

    replay = replay_clicks(spark, data_dir, start_click_totals, totals, progress=log)
    replay.day_by_day(schedule=by_offset_range, at_stop=write_backlog)
    return consumers.compute_batch_lag(log.read(), messages).drop("consumer", "topic")
