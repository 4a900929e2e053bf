"""The click lake: parsed events and quarantined messages, written in one pass and one commit.

    <lake>/table=events/event_date=2025-03-03/...
    <lake>/table=quarantine/event_date=2025-03-03/...

Spark's file sink records committed files in a metadata log at the lake root. Read from the root,
as these functions do, to exclude uncommitted files left by failed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from streamlens.functions.clock import utc_date
from streamlens.operators.payloads import (
    EVENT_FIELDS,
    parse_click_events,
    has_any_field,
)
from streamlens.schemas import MESSAGE_ID
from streamlens.sources.topics import Feed
from streamlens.streaming.job import EVERY_5_SECONDS, Job

_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, broker_ts TIMESTAMP, user_id INT, "
    "event_ts TIMESTAMP, page_url STRING, action STRING, duration_ms BIGINT, "
    "msg_key BINARY, msg_value BINARY, `table` STRING, event_date DATE"
)
_LINEAGE_COLUMNS = ("event_date", *MESSAGE_ID, "broker_ts")
_RAW_COLUMNS = ("msg_key", "msg_value")


def start_click_lake(
    feed: Feed,
    lake: str,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    file_format: str = "parquet",
) -> Job:
    """Append parsed click events to a lake table partitioned by ``event_date``.

    The date falls back to the broker timestamp when the event timestamp is missing. Messages with
    no parseable fields are quarantined with their raw bytes.
    """
    job = Job(checkpoint, trigger)
    routed_df = parse_click_events(job.follow(feed)).withColumns(
        {
            "table": when(has_any_field(), "events").otherwise("quarantine"),
            "event_date": utc_date(coalesce("event_ts", "broker_ts")),
            **{name: when(~has_any_field(), col(name)) for name in _RAW_COLUMNS},
        }
    )
    output_df = routed_df.select(
        "table", *_LINEAGE_COLUMNS, *EVENT_FIELDS, *_RAW_COLUMNS
    )
    return job.append_files(
        "lake", output_df, lake, ["table", "event_date"], file_format
    )


def read_lake_events(
    spark: SparkSession, lake: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the committed events from the lake."""
    return _read_table(spark, lake, file_format, "events").select(
        *_LINEAGE_COLUMNS, *EVENT_FIELDS
    )


def read_lake_quarantine(
    spark: SparkSession, lake: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the messages that were quarantined because no field could be parsed."""
    return _read_table(spark, lake, file_format, "quarantine").select(
        *_LINEAGE_COLUMNS, *_RAW_COLUMNS
    )


def _read_table(
    spark: SparkSession, lake: str, file_format: str, table_name: str
) -> DataFrame:
    return spark.read.load(lake, file_format, _SCHEMA).filter(
        col("table") == table_name
    )
