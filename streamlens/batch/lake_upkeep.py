"""Lake table maintenance: incremental totals with late-arriving events, and file compaction."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from streamlens.functions.clock import WEEK, utc_date, utc_week
from streamlens.functions.urls import page_path
from streamlens.operators.lookups import HotKeys, lookup_join, materialize_if_large
from streamlens.sinks.base import Batch, Layout
from streamlens.sinks.folders import FolderTable
from streamlens.storage import cached

_TOTALS_KEY = ["event_date", "page_path"]
_TOTALS_SCHEMA = (
    "event_date DATE, page_path STRING, view_count BIGINT, click_count BIGINT, loads BIGINT, "
    "last_load DATE"
)


def daily_totals_layout() -> Layout:
    """Return the layout of the table maintained by :func:`merge_weekly_load`."""
    return Layout(
        StructType.fromDDL(_TOTALS_SCHEMA), _TOTALS_KEY, partition_by=["event_date"]
    )


def list_received_weeks(events: DataFrame) -> list[date]:
    """Return the sorted start dates (Mondays) of the weeks in which ``events`` were received."""
    return sorted(
        week for (week,) in events.select(utc_week("received_at")).distinct().collect()
    )


def merge_weekly_load(events: DataFrame, week: date, totals: FolderTable) -> None:
    """Add the views and clicks received in one week to the totals per event date and page.

    Late-arriving events update the totals for their event date. The table is partitioned by date,
    so only the affected partitions are read, and only the keys in the load are upserted. A week
    that has already been loaded is skipped.
    """
    upsert = totals.open(daily_totals_layout())
    batch = Batch(f"week-{week.isoformat()}")
    if totals.holds(batch):
        return
    start = datetime.combine(week, time(), timezone.utc)
    new_counts = (
        events.filter(
            (col("received_at") >= start) & (col("received_at") < start + WEEK)
        )
        .filter(col("action").isin("view", "click"))
        .dropna(subset=["event_ts", "page_url"])
        .groupBy(
            utc_date("event_ts").alias("event_date"), page_path().alias("page_path")
        )
        .agg(
            count_if(col("action") == "view").alias("new_views"),
            count_if(col("action") == "click").alias("new_clicks"),
        )
    )
    with cached(new_counts):
        affected_dates = [
            day for (day,) in new_counts.select("event_date").distinct().collect()
        ]
        existing = totals.read().filter(col("event_date").isin(affected_dates))
        merged = new_counts.join(existing, _TOTALS_KEY, "left").select(
            *_TOTALS_KEY,
            (zeroifnull("view_count") + col("new_views")).alias("view_count"),
            (zeroifnull("click_count") + col("new_clicks")).alias("click_count"),
            (zeroifnull("loads") + 1).alias("loads"),
            greatest("last_load", lit(week)).alias("last_load"),
        )
        upsert(merged, batch)


def compute_partition_file_stats(df: DataFrame, partition_col: str) -> DataFrame:
    """Count ``rows``, ``files`` and ``bytes`` per partition of a table read directly from files."""
    per_file = df.groupBy(
        partition_col, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return per_file.groupBy(partition_col).agg(
        F.sum("count").alias("rows"),
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def compact(
    df: DataFrame, partition_col: str, target: str, file_bytes: int = 256 << 20
) -> None:
    """Deduplicate and compact a partitioned table into the new folder ``target``.

    Each partition is rewritten as fewer files of about ``file_bytes`` each, so a large partition
    is still written by many tasks. The source table is not modified.

    Duplicates hash to the same output file, so one shuffle both repartitions and deduplicates. An
    extra deduplication shuffle runs first only if a row has enough duplicates to skew a task.
    """
    num_files = greatest(
        least(ceil(col("bytes") / file_bytes), col("files") - 1), lit(1)
    )
    # Wrap the join key in a struct so that the null partition also matches.
    join_key = struct(partition_col).alias("_partition")
    file_counts = materialize_if_large(
        compute_partition_file_stats(df, partition_col).select(
            join_key, num_files.alias("_files")
        )
    )
    rows = df.distinct() if HotKeys.find(df, df.columns) else df
    (
        lookup_join(rows.select("*", join_key), file_counts, ["_partition"])
        .select(*df.columns, pmod(xxhash64(*df.columns), "_files").alias("_file"))
        .repartition(partition_col, "_file")
        .distinct()
        .drop("_file")
        .write.partitionBy(partition_col)
        .parquet(target)
    )


def compact_event_lake(lake: DataFrame, partition_col: str, target: str) -> DataFrame:
    """Compact a lake of click events and return before and after statistics per partition."""
    compact(lake, partition_col, target)
    compacted = lake.sparkSession.read.schema(lake.schema).parquet(target)
    before = compute_partition_file_stats(lake, partition_col).toDF(
        partition_col, "rows_before", "files_before", "bytes"
    )
    after = compacted.groupBy(partition_col).agg(
        count("*").alias("rows_after"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
        count_if(col("action") == "click").alias("click_count"),
        count_distinct("_metadata.file_path").alias("files_after"),
    )
    return before.join(after, partition_col).select(
        partition_col,
        *(
            "rows_before",
            "rows_after",
            "first_event_id",
            "last_event_id",
            "click_count",
        ),
        *("files_before", "files_after"),
    )
