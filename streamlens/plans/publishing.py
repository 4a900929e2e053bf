"""Plans that publish to topics, and end-to-end pipelines that pass through a topic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, try_validate_utf8

from streamlens.batch import publishing, repair
from streamlens.batch.publishing import origin
from streamlens.operators.payloads import EVENT_FIELDS, parse_click_events, payload_text
from streamlens.plans.workspace import new_table, new_topics
from streamlens.schemas import ENVELOPE, MESSAGE_ID
from streamlens.sinks.base import Batch
from streamlens.sources.indexes import FolderIndexes
from streamlens.sources.parquet import ParquetSource
from streamlens.sources.tables import load_table, table_source
from streamlens.storage import create_scratch_dir
from streamlens.streaming import documents, flows, ingestion, landing
from streamlens.streaming.job import Job
from streamlens.streaming.replay import (
    Replay,
    NonTransactionalStore,
    captured_feed,
    make_feed_starter,
    capture_snapshots,
    sized_for,
)


def round_robin_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish log lines round-robin across a topic's three partitions and read them back."""
    lines = load_table(spark, data_dir, "producer_lines")
    topics = new_topics(spark)
    publishing.publish_lines(lines, topics, "lines", Batch("lines"))
    payload = payload_text().alias("payload")
    return topics.read("lines").select(
        origin("file_id"), origin("line_no"), *MESSAGE_ID, payload
    )


def events_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived events as JSON messages, then read them back and parse them."""
    events = load_table(spark, data_dir, "click_archive")
    topics = new_topics(spark)
    publishing.publish_events(events, topics, "events", Batch("archive"))
    event_id = col("msg_key").cast("string").cast("long").alias("event_id")
    payload = payload_text().alias("payload")
    return parse_click_events(topics.read("events")).select(
        event_id, payload, *EVENT_FIELDS
    )


def topic_rekey_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey clicks by user into a 12-partition topic; return old and new partitions and offsets."""
    messages = load_table(spark, data_dir, "click_messages")
    topics = new_topics(spark)
    publishing.rekey_by_user(messages, topics, "by_user", Batch("rekey"))
    return topics.read("by_user").select(
        *map(origin, MESSAGE_ID),
        col("msg_key").cast("string").cast("int").alias("user_id"),
        col("partition_id").alias("new_partition"),
        col("msg_offset").alias("new_offset"),
    )


def click_message_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events recovered from malformed clicks to a corrections topic and read them back."""
    messages = load_table(spark, data_dir, "click_messages")
    topics = new_topics(spark)
    repair.publish_repairs(messages, topics, "corrections", Batch("repair"))
    corrections = parse_click_events(topics.read("corrections"))
    return corrections.select(
        *map(origin, MESSAGE_ID), *EVENT_FIELDS, "headers.repaired_fields"
    )


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both topics from the earliest offset, then tail new messages, across a restart."""
    archive_path = create_scratch_dir(spark).path
    source = table_source(spark, data_dir, "click_messages", "profile_messages")
    Replay(
        source, make_feed_starter(landing.start_topic_archive, archive_path)
    ).day_by_day(days_at_once=3)
    messages = spark.read.schema(ENVELOPE).parquet(archive_path)
    return messages.select(
        "topic",
        *MESSAGE_ID,
        "broker_ts",
        try_validate_utf8(col("msg_key").cast("string")).alias("key_text"),
        try_validate_utf8(payload_text()).alias("payload"),
        octet_length("msg_value").cast("long").alias("value_bytes"),
    )


def api_responses_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish successful profile API responses to a topic across a restart and read them back."""
    topics = new_topics(spark)
    failed_calls = new_table(spark)

    def start_publisher(responses: ParquetSource, checkpoint: str, trigger: str) -> Job:
        return ingestion.start_response_publisher(
            responses.stream(), topics, "profiles", failed_calls, checkpoint, trigger
        )

    Replay(
        table_source(spark, data_dir, "api_responses"), start_publisher, "finished_at"
    ).with_restart()
    payload = payload_text().alias("payload")
    return topics.read("profiles").select(origin("response_id"), *MESSAGE_ID, payload)


def api_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile API pipeline in two incremental runs and return the final dashboard."""
    run_flow = partial(
        flows.run_api_to_dashboard,
        topics=new_topics(spark),
        topic="profiles",
        indexes=FolderIndexes(spark, create_scratch_dir(spark).path),
        index="profiles",
        failed_calls=new_table(spark),
        quarantine=new_table(spark),
        checkpoint=create_scratch_dir(spark).path,
    )
    responses = table_source(spark, data_dir, "api_responses")
    with sized_for(responses):
        for snapshot in capture_snapshots(responses, "finished_at"):
            dashboard = run_flow(snapshot)
    return dashboard


def click_lines_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw log lines to a topic, then count clicks per user from that topic."""
    lines = load_table(spark, data_dir, "producer_lines")
    with sized_for(table_source(spark, data_dir, "producer_lines")):
        return flows.run_lines_to_totals(
            lines,
            new_topics(spark),
            "lines",
            new_table(spark),
            create_scratch_dir(spark).path,
        )


def search_index_append_once(
    spark: SparkSession, data_dir: str, drill: bool = True
) -> DataFrame:
    """Write click events and profile records to one index exactly once, using source-derived IDs.

    If ``drill`` is true, a mid-batch crash is injected and the job is later rerun from scratch.
    """
    index = NonTransactionalStore(new_table(spark), 0 if drill else None)
    quarantine = new_table(spark)
    profile_feed = captured_feed(table_source(spark, data_dir, "profile_messages"))
    start_job = make_feed_starter(
        documents.start_document_index, profile_feed, index, quarantine
    )
    for _ in range(2 if drill else 1):
        Replay(table_source(spark, data_dir, "click_messages"), start_job).in_one_run()
    return index.read()
