"""Plans for the profile topic, the profile directory built from it, and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamlens.analytics import profiles as reports
from streamlens.batch import index_upkeep, validation
from streamlens.plans.workspace import (
    new_database,
    new_snapshot,
    new_table,
    replay_profiles,
)
from streamlens.schemas import DOCUMENT_FIELDS
from streamlens.sinks.base import Batch, write_batch
from streamlens.sinks.database import DatabaseTable
from streamlens.sources.indexes import FolderIndexes
from streamlens.sources.tables import load_table
from streamlens.storage import create_scratch_dir
from streamlens.streaming import estimates
from streamlens.streaming import profiles as jobs
from streamlens.streaming.replay import CrashOnce

# Name of the live index, also used as the name prefix for its other generations.
LIVE_INDEX = "profiles"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "profile_messages")


def _load_index_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = load_table(spark, data_dir, "profile_documents")
    return documents.filter(col("index_name").startswith(LIVE_INDEX))


def _load_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("click_messages", "user_accounts", "profile_messages")
    return [load_table(spark, data_dir, name) for name in table_names]


def profile_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest document per email address from the profile topic, across a restart."""
    index = new_table(spark)
    quarantine = new_table(spark)
    replay_profiles(
        spark, data_dir, jobs.start_profile_directory, index, quarantine
    ).with_restart()
    return index.read().select(*DOCUMENT_FIELDS)


def profile_records_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each streamed profile record as a flattened row with all its scalar fields."""
    records_table = new_table(spark)
    replay_profiles(
        spark, data_dir, jobs.start_profile_records, records_table
    ).in_one_run()
    return records_table.read()


def recent_profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of the 20 most recent records on the profile topic."""
    snapshot = new_snapshot(spark)
    replay_profiles(spark, data_dir, jobs.start_recent_profiles, snapshot).in_one_run()
    return snapshot.read().select("recency", "broker_ts", *DOCUMENT_FIELDS)


def approx_live_document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the directory's end-of-day document counts from sketches of the stream."""
    sketch_table = new_table(spark)
    replay_profiles(
        spark, data_dir, estimates.start_email_sketches, sketch_table
    ).in_one_run()
    return estimates.estimated_document_counts(sketch_table.read())


def profile_message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid profile messages and records, with the rejection reason."""
    errors = validation.find_profile_errors(_messages(spark, data_dir))
    quarantine = new_table(spark)
    write_batch(quarantine, errors, Batch("validation"))
    return quarantine.read()


def profile_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode profile payload maps into key-value rows, excluding login data and IDs."""
    return reports.explode_map_entries(_messages(spark, data_dir))


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each profile's change history, which index upserts do not retain."""
    history_table = new_table(spark)
    write_batch(
        history_table,
        reports.build_change_history(_messages(spark, data_dir)),
        Batch("history"),
    )
    return history_table.read()


def directory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory's hourly document count, with insert and update counts."""
    return reports.compute_hourly_growth(_messages(spark, data_dir))


def directory_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current directory by country, gender and age, with subtotals."""
    return reports.rollup_demographics(_messages(spark, data_dir))


def profile_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster emails that may belong to one person, based on shared logins or phone numbers."""
    return reports.find_identity_clusters(_messages(spark, data_dir))


def clicks_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and users who clicked by the country and gender in their current profile."""
    return reports.count_clicks_by_country(*_load_feeds(spark, data_dir))


def clicks_with_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each click with the user's profile location as of the click's arrival time."""
    return reports.enrich_clicks_with_location(*_load_feeds(spark, data_dir))


def profile_index_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the profile topic into the live index and return each document with its outcome."""
    documents = load_table(spark, data_dir, "profile_documents")
    live_documents = documents.filter(col("index_name") == LIVE_INDEX).select(
        *DOCUMENT_FIELDS
    )
    index = new_table(spark)
    journal = new_table(spark)
    quarantine = new_table(spark)
    write_batch(index, live_documents, Batch("restore"), keys=["email"])
    messages = _messages(spark, data_dir)
    return index_upkeep.merge_profiles(
        messages, index, journal, quarantine, Batch("merge")
    )


def index_pattern_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all separately stored profile index generations as one table, using a wildcard."""
    documents = load_table(spark, data_dir, "profile_documents")
    indexes = FolderIndexes(spark, create_scratch_dir(spark).path)
    index_upkeep.restore_indexes(documents, indexes, Batch("restore"))
    return indexes.scan(f"{LIVE_INDEX}*", documents.drop("index_name").schema)


def index_document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per profile index generation and in total."""
    return reports.count_documents(_load_index_generations(spark, data_dir))


def index_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all generations into a new index, keeping the last indexed document per email."""
    latest = index_upkeep.consolidate_indexes(_load_index_generations(spark, data_dir))
    index = new_table(spark)
    write_batch(index, latest, Batch("consolidation"), keys=["email"])
    return index.read()


def profile_database_sync(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    log_table: str = "profile_log",
    directory_table: str = "profile_directory",
    drill: bool = True,
) -> DataFrame:
    """Sync the profile directory to a database and return it with each email's log row count.

    Without a JDBC ``url``, this uses an in-memory Derby database, which only works in local mode.
    If ``drill`` is true, a crash is injected after the first batch is written to the log table.
    """
    url = url or new_database(spark)
    log = CrashOnce(
        DatabaseTable(spark, url, log_table), batch_number=0 if drill else None
    )
    directory = DatabaseTable(spark, url, directory_table)
    replay_profiles(
        spark, data_dir, jobs.start_profile_sync, log, directory
    ).with_restart()
    return jobs.logged_directory(log.read(), directory.read())
