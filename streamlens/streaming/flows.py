"""End-to-end pipelines that publish to a new topic and consume it to produce a result.

Each pipeline tracks the progress of all its stages under one checkpoint. Rerunning it with the
same checkpoint resumes where it stopped without repeating work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from streamlens.analytics.profiles import get_recent_documents
from streamlens.batch.publishing import DeliveryLog, check_topic_size, publish_lines
from streamlens.sinks.base import Batch, Store
from streamlens.sinks.folders import FolderTable
from streamlens.sources.http import FetchPolicy, Transport, http_get
from streamlens.sources.indexes import Indexes
from streamlens.sources.parquet import ParquetSource
from streamlens.sources.topics import Feed, Topics
from streamlens.storage import Location
from streamlens.streaming.click_totals import start_click_totals
from streamlens.streaming.ingestion import (
    is_publishable,
    polling_requests,
    start_api_poller,
    start_response_publisher,
)
from streamlens.streaming.job import EVERY_5_SECONDS, AVAILABLE_NOW, Job
from streamlens.streaming.profiles import record_order, start_profile_directory


def run_lines_to_totals(
    lines: DataFrame,
    topics: Topics,
    topic: str,
    totals: Store,
    checkpoint: str,
    delivery_id: str | None = None,
) -> DataFrame:
    """Publish click log lines, consume the topic from its beginning and return clicks per user.

    Each ``delivery_id`` is counted once. It defaults to an ID built from the row count and a
    checksum, so only identical input is treated as a duplicate. The topic must contain only the
    delivered messages.
    """
    checksum_expr = F.sum(xxhash64(*lines.columns).cast("decimal(20, 0)"))
    count, checksum = lines.agg(F.count("*"), checksum_expr).first()
    batch = Batch(delivery_id or f"lines-{count}-{checksum}")

    def publish() -> int:
        publish_lines(lines, topics, topic, batch, keep_order=False)
        return count

    delivery_log = DeliveryLog(Location(lines.sparkSession, f"{checkpoint}/deliveries"))
    delivery_log.once(batch, publish)
    check_topic_size(topics, topic, delivery_log.messages())
    feed = Feed(topics, topic, "earliest")
    start_click_totals(feed, totals, checkpoint, AVAILABLE_NOW).await_termination()
    return totals.read()


def start_service_to_directory(
    endpoint: str,
    topics: Topics,
    topic: str,
    index: Store,
    unpublished: Store,
    quarantine: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    requests: DataFrame | None = None,
    policy: FetchPolicy = FetchPolicy(),
    transport: Transport = http_get,
) -> Job:
    """Continuously poll a profile service, publish to a topic and update the profile directory.

    ``requests`` is a stream of requests to ``endpoint``, one per second by default. Failed and
    empty responses go to ``unpublished``, and records without an email address to ``quarantine``.
    ``index`` can be read at any time. If either stage fails, awaiting the job stops the other.
    """
    if requests is None:
        requests = polling_requests(topics.spark, [endpoint])
    job = start_api_poller(
        requests.withColumn("endpoint", lit(endpoint)),
        topics,
        topic,
        FolderTable(topics.spark, f"{checkpoint}/call_log"),
        f"{checkpoint}/poller",
        trigger,
        policy=policy,
        transport=transport,
        unpublished=unpublished,
    )
    feed = Feed(topics, topic, "earliest")
    return job.followed_by(
        lambda: start_profile_directory(
            feed, index, quarantine, f"{checkpoint}/directory", trigger
        )
    )


def run_api_to_dashboard(
    responses: ParquetSource,
    topics: Topics,
    topic: str,
    indexes: Indexes,
    index: str,
    failed_calls: Store,
    quarantine: Store,
    checkpoint: str,
    count: int = 20,
) -> DataFrame:
    """Replay recorded API responses through a topic into the profile directory.

    Returns the dashboard of recent documents across all indexes whose name starts with ``index``.
    """
    start_response_publisher(
        responses.stream(),
        topics,
        topic,
        failed_calls,
        f"{checkpoint}/publisher",
        AVAILABLE_NOW,
    ).await_termination()
    check_topic_size(topics, topic, responses.read().filter(is_publishable()).count())

    profile_index = indexes.index(index)
    start_profile_directory(
        Feed(topics, topic, "earliest"),
        profile_index,
        quarantine,
        f"{checkpoint}/directory",
        AVAILABLE_NOW,
        sequence_header="response_id",
    ).await_termination()

    documents = indexes.scan(f"{index}*", profile_index.read().schema)
    return get_recent_documents(documents, record_order("response_id"), count)
