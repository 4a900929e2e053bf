"""Index click events and profile records as search documents with deterministic IDs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, isnotnull, isnull, lit, when

from streamlens.operators.payloads import (
    EVENT_FIELDS,
    parse_click_events,
    has_any_field,
    parse_profile_records,
)
from streamlens.schemas import DOCUMENT_FIELDS, MESSAGE_ID
from streamlens.session import SHUFFLE_PARTITIONS, session_settings
from streamlens.sinks.base import Batch, Layout, Store
from streamlens.sources.topics import Feed
from streamlens.storage import cached, populate_cache
from streamlens.streaming.job import EVERY_5_SECONDS, Job

_LINEAGE_COLUMNS = ("feed", "topic", *MESSAGE_ID)
# Each deduplication task holds all of its distinct documents in memory.
_DOCUMENTS_PER_TASK = 250_000


def start_document_index(
    clicks: Feed,
    profiles: Feed,
    index: Store,
    quarantine: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
) -> Job:
    """Upsert each click event and profile record into a shared index as a separate document.

    ``doc_id`` is derived only from the record's lineage, so retries, redeliveries and replays
    without the checkpoint are idempotent, even in a non-transactional index. Messages that yield
    no document go to ``quarantine``; profile messages are quarantined without their payload.
    """
    job = Job(checkpoint, trigger)
    events = parse_click_events(job.follow(clicks, "clicks")).withColumns(
        {
            "feed": lit("click"),
            "record_no": when(has_any_field(), 0),
            "msg_value": when(~has_any_field(), col("msg_value")),
        }
    )
    records = parse_profile_records(job.follow(profiles, "profiles"), keep_empty=True)
    combined = events.unionByName(records.withColumn("feed", lit("profile")), True)
    df = combined.withColumn("doc_id", concat_ws(":", *_LINEAGE_COLUMNS, "record_no"))

    index_cols = (
        "feed",
        *MESSAGE_ID,
        "record_no",
        "doc_id",
        *EVENT_FIELDS,
        *DOCUMENT_FIELDS,
    )
    quarantine_cols = (*_LINEAGE_COLUMNS, "broker_ts", "msg_value")
    write_index = index.open(Layout(df.select(*index_cols).schema, keys=["doc_id"]))
    write_quarantine = quarantine.open(
        Layout(df.select(*quarantine_cols).schema, keys=_LINEAGE_COLUMNS)
    )

    def index_batch(parsed: DataFrame, batch: Batch) -> None:
        with cached(parsed), session_settings(
            parsed.sparkSession, _shuffle_settings(parsed)
        ):
            write_index(
                parsed.filter(isnotnull("record_no")).select(*index_cols).distinct(),
                batch,
            )
            write_quarantine(
                parsed.filter(isnull("record_no")).select(*quarantine_cols).distinct(),
                batch,
            )

    return job.for_each_batch("documents", df.drop("msg_key", "headers"), index_batch)


def _shuffle_settings(documents: DataFrame) -> dict[str, str]:
    """Return settings that raise the shuffle partition count if the cached batch needs more."""
    row_count = populate_cache(documents.select(), count=count("*"))["count"]
    num_partitions = math.ceil(row_count / _DOCUMENTS_PER_TASK)
    if num_partitions <= int(documents.sparkSession.conf.get(SHUFFLE_PARTITIONS)):
        return {}
    return {
        SHUFFLE_PARTITIONS: str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
