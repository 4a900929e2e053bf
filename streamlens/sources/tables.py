"""Parquet tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streamlens.schemas import ENVELOPE
from streamlens.sources.parquet import ParquetSource
from streamlens.storage import Location

TABLE_SCHEMAS: dict[str, StructType | str] = {
    "click_messages": ENVELOPE,
    "profile_messages": ENVELOPE,
    "click_archive": (
        "event_id BIGINT, user_id BIGINT, event_ts TIMESTAMP, page_url STRING, action STRING, "
        "duration_ms BIGINT, received_at TIMESTAMP"
    ),
    "producer_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
    "api_responses": (
        "response_id BIGINT, request_id BIGINT, attempt INT, endpoint STRING, status_code INT, "
        "body STRING, elapsed_ms BIGINT, finished_at TIMESTAMP"
    ),
    "offset_commits": (
        "consumer STRING, topic STRING, partition_id BIGINT, batch_id BIGINT, end_offset BIGINT, "
        "committed_at TIMESTAMP"
    ),
    "replay_requests": (
        "replay_id BIGINT, partition_id BIGINT, start_offset BIGINT, end_offset BIGINT"
    ),
    "profile_documents": (
        "index_name STRING, gender STRING, email STRING, nationality STRING, phone STRING, "
        "first_name STRING, last_name STRING, timezone_desc STRING, city STRING, country STRING, "
        "indexed_at TIMESTAMP"
    ),
    "click_snapshots": "doc_id STRING, user_id BIGINT, total_clicks BIGINT, processed_at TIMESTAMP",
    "user_accounts": (
        "user_id BIGINT, email STRING, tier STRING, signed_up_at TIMESTAMP, is_bot BOOLEAN"
    ),
    "site_pages": "page_path STRING, page_kind STRING, category STRING",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def table_source(spark: SparkSession, data_dir: str, *names: str) -> ParquetSource:
    """Return a streamable source for one or more tables that share a schema."""
    files = [f"{name}.parquet" for name in names]
    for file in files:
        if not Location(spark, f"{data_dir}/{file}").exists():
            raise FileNotFoundError(f"{data_dir} holds no {file}")
    return ParquetSource(
        spark, f"{data_dir}/{','.join(files)}", TABLE_SCHEMAS[names[0]]
    )
