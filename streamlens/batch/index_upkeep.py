"""Index maintenance: restores, snapshot downsampling, upserts and consolidation."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    isnull,
    min_by,
    struct,
    unix_micros,
    when,
)

from streamlens.functions.clock import shift_time, utc_date
from streamlens.operators.lookups import lookup_join
from streamlens.operators.payloads import has_email, parse_profile_records
from streamlens.operators.ranking import latest_per_key
from streamlens.schemas import DOCUMENT_FIELDS, RECORD_ORDER
from streamlens.sinks.base import Batch, Store, write_batch
from streamlens.sinks.folders import FolderTable
from streamlens.sources.indexes import FolderIndexes
from streamlens.storage import cached, materialize


def restore_indexes(dump: DataFrame, indexes: FolderIndexes, batch: Batch) -> None:
    """Restore each ``index_name`` in a dump as a separate index, dropping its all-null fields.

    Indexes with the same populated fields are written in a single pass over the dump.
    """
    fields = [name for name in dump.columns if name != "index_name"]
    names_by_fields = defaultdict(list)
    for row in (
        dump.groupBy("index_name").agg(*(count(f).alias(f) for f in fields)).collect()
    ):
        names_by_fields[tuple(name for name in fields if row[name])].append(
            row["index_name"]
        )
    for populated_fields, names in names_by_fields.items():
        indexes.load(
            dump.select("index_name", *populated_fields), names, batch, keys=["email"]
        )


def downsample_snapshots(index: FolderTable, retention: timedelta) -> list[str]:
    """Downsample an index of click snapshots and return the folders that still need deleting.

    A snapshot (all documents with the same ``processed_at``) is retained if it is within
    ``retention`` of the latest one or is the last of its UTC date. To remove duplicates from
    retried writes, it keeps one document per user: the highest total, then the lowest ``doc_id``.

    The rewrite is atomic and idempotent: a failed run leaves the index unchanged, and a rerun
    removes nothing more. Old files are deleted immediately if this application wrote them; see
    :meth:`~streamlens.sinks.folders.FolderTable.superseded` for the others.
    """
    documents = index.read()
    snapshot_ts = col("processed_at")
    by_day = documents.groupBy(utc_date(snapshot_ts).alias("day"))
    daily_latest = materialize(by_day.agg(F.max(snapshot_ts).alias("end")))
    is_recent = (
        snapshot_ts >= daily_latest.agg(shift_time(F.max("end"), -retention)).scalar()
    )
    joined = lookup_join(
        documents.withColumn("day", utc_date(snapshot_ts)), daily_latest, ["day"]
    )
    tie_break = ["doc_id"] if "doc_id" in documents.columns else []
    sort_key = struct(bitwise_not("total_clicks"), *tie_break)
    top_document = min_by(struct(*documents.columns), sort_key)
    groups = joined.filter(is_recent | (snapshot_ts == col("end"))).groupBy(
        snapshot_ts, "user_id"
    )
    index.rewrite(groups.agg(top_document.alias("best")).select("best.*"))
    return index.superseded()


def consolidate_indexes(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by email across indexes, keeping the most recently indexed in full.

    Ties are broken by the lowest index name. ``source_index`` is the index of the selected
    document, and ``copies`` is the number of indexes that contain the email.
    """
    value_cols = [name for name in (*DOCUMENT_FIELDS, "indexed_at") if name != "email"]
    latest_document = min_by(
        struct(*value_cols, col("index_name").alias("source_index")),
        struct(-unix_micros("indexed_at"), "index_name"),
    )
    return (
        documents.groupBy("email")
        .agg(latest_document.alias("winner"), count("*").alias("copies"))
        .select("email", "winner.*", "copies")
        .select(*DOCUMENT_FIELDS, "indexed_at", "source_index", "copies")
    )


def merge_profiles(
    messages: DataFrame,
    index: Store,
    journal: FolderTable,
    quarantine: Store,
    batch: Batch,
) -> DataFrame:
    """Upsert the latest record for each email into an existing index and return the merged index.

    Each returned document has a merge ``outcome``: ``inserted``, ``updated``, ``unchanged`` or
    ``untouched``. Changes are committed to ``journal`` before they are applied, so a failed merge
    can be retried and still reports the correct outcomes. Only inserted and updated documents are
    written. Records without an email are written to ``quarantine``.
    """
    document = struct(*DOCUMENT_FIELDS)
    outcome = (
        when(isnull("old"), "inserted")
        .when(col("old") == document, "unchanged")
        .otherwise("updated")
    )
    with cached(
        parse_profile_records(messages).select(*DOCUMENT_FIELDS, *RECORD_ORDER)
    ) as records:
        write_batch(quarantine, records.filter(~has_email()), batch)
        latest_records = latest_per_key(
            records.filter(has_email()), ["email"], RECORD_ORDER
        )
        existing = index.read().select("email", document.alias("old"))
        joined = latest_records.join(existing, "email", "left")
        write_batch(
            journal, joined.select(*DOCUMENT_FIELDS, outcome.alias("outcome")), batch
        )

    changes = journal.read_batch(batch)
    upserts = changes.filter(col("outcome") != "unchanged").drop("outcome")
    write_batch(index, upserts, batch, keys=["email"])
    merged = index.read().join(changes.select("email", "outcome"), "email", "left")
    return merged.fillna("untouched", "outcome").select(*DOCUMENT_FIELDS, "outcome")
