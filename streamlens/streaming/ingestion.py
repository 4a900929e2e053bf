"""Ingest HTTP API responses into a topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, isnotnull, lit, posexplode
from pyspark.sql.types import StructType

from streamlens.operators.routing import RoundRobin
from streamlens.sinks.base import Batch, Layout, Store
from streamlens.sinks.folders import FolderTable
from streamlens.sources.http import (
    RESPONSE_SCHEMA,
    FetchPolicy,
    Transport,
    fetch,
    http_get,
    is_success,
)
from streamlens.sources.topics import Topics
from streamlens.streaming.job import EVERY_5_SECONDS, Job


def is_publishable() -> Column:
    """Check whether a response succeeded and has a non-empty body, valid or not; never null."""
    return is_success() & isnotnull("body") & (col("body") != "")


def _as_messages(responses: DataFrame, id_col: str) -> DataFrame:
    """Convert publishable responses to messages with their finish time and an ``id_col`` header."""
    return responses.filter(is_publishable()).select(
        col("body").alias("msg_value"),
        col("finished_at").alias("broker_ts"),
        create_map(lit(id_col), col(id_col).cast("string")).alias("headers"),
    )


def start_response_publisher(
    responses: DataFrame,
    target: Topics,
    topic: str,
    unpublished: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    partitions: int = 3,
) -> Job:
    """Publish each successful response in a stream of recorded responses as an unkeyed message.

    Failed and empty responses go to ``unpublished``.
    """
    write_unpublished = unpublished.open(Layout(responses.schema))

    def publish_batch(df: DataFrame, batch: Batch) -> None:
        target.publish(
            topic, _as_messages(df, "response_id"), batch, RoundRobin(partitions)
        )
        write_unpublished(df.filter(~is_publishable()), batch)

    return Job(checkpoint, trigger).for_each_batch(
        "responses", responses, publish_batch
    )


def polling_requests(
    spark: SparkSession, endpoints: Sequence[str], per_second: int = 1
) -> DataFrame:
    """Generate an unbounded stream of ``per_second`` requests per second for each endpoint."""
    ticks = spark.readStream.load(format="rate", rowsPerSecond=per_second)
    requests = ticks.select(
        "value", posexplode(lit(list(endpoints))).alias("place", "endpoint")
    )
    request_id = col("value") * len(endpoints) + col("place")
    return requests.select(request_id.alias("request_id"), "endpoint")


def start_api_poller(
    requests: DataFrame,
    target: Topics,
    topic: str,
    call_log: FolderTable,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    partitions: int = 3,
    policy: FetchPolicy = FetchPolicy(),
    transport: Transport = http_get,
    unpublished: Store | None = None,
) -> Job:
    """Send a stream of requests from the executors and publish each successful response.

    HTTP calls are not replayable, so ``call_log`` acts as a write-ahead log: responses are
    committed there first and published from it. A batch retried after that commit does not call
    the service again. Failed and empty responses also go to ``unpublished``, if provided.
    """
    layout = Layout(StructType.fromDDL(RESPONSE_SCHEMA))
    write_log = call_log.open(layout)
    write_unpublished = unpublished and unpublished.open(layout)

    def fetch_and_publish(df: DataFrame, batch: Batch) -> None:
        write_log(fetch(df, policy, transport), batch)
        responses = call_log.read_batch(batch)
        target.publish(
            topic, _as_messages(responses, "request_id"), batch, RoundRobin(partitions)
        )
        if write_unpublished:
            write_unpublished(responses.filter(~is_publishable()), batch)

    return Job(checkpoint, trigger).for_each_batch("calls", requests, fetch_and_publish)
