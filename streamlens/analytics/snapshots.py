"""Reports on an append-only index of click totals, which are cumulative and must not be summed.

A snapshot is the set of documents sharing a ``processed_at``. Batch retries can write duplicate
rows for a user, and totals restart from zero if the job loses its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, stack, struct, unix_micros, when

from streamlens.operators.lookups import lookup_join, materialize_if_large
from streamlens.operators.ordered import (
    slice_by_counter,
    running_min,
    running_sum,
    scan,
)
from streamlens.storage import materialize

# Bucket by 2 ** 38 microseconds (about three days). A user has one row per snapshot in a bucket.
_SNAPSHOT_BUCKET_BITS = 38


def get_latest_totals(documents: DataFrame) -> DataFrame:
    """Return each user's latest total and whether it comes from the latest snapshot overall."""
    latest_snapshot_ts = documents.agg(F.max("processed_at")).scalar()
    return (
        documents.groupBy("user_id")
        .agg(F.max(struct("processed_at", "total_clicks")).alias("last"))
        .select(
            "user_id",
            "last.total_clicks",
            col("last.processed_at").alias("last_snapshot"),
        )
        .withColumn("is_current", col("last_snapshot") == latest_snapshot_ts)
    )


def compute_click_deltas(documents: DataFrame) -> DataFrame:
    """Compute new and lifetime clicks per user and snapshot, keeping only positive deltas.

    If any user's total decreases, the snapshot is a counter reset and all its totals count as new.
    """
    snapshot_times = _bucket_by_time(documents.select("processed_at").distinct())
    next_at = running_min("processed_at", "after")
    snapshots = materialize(scan(snapshot_times, [], ["processed_at"], next_at=next_at))
    with_previous = materialize(_with_previous_total(documents, snapshots))

    total = col("total")
    previous_total = col("before")
    first_snapshot_ts = snapshots.agg(F.min("processed_at")).scalar()
    decreases = with_previous.filter(
        (total < previous_total) & (col("processed_at") > first_snapshot_ts)
    )
    resets = decreases.select("processed_at", lit(True).alias("is_reset")).distinct()
    deltas = (
        lookup_join(
            with_previous, materialize_if_large(resets), ["processed_at"], "left"
        )
        .fillna(False, "is_reset")
        .withColumn(
            "new_clicks", when(col("is_reset"), total).otherwise(total - previous_total)
        )
        .filter(col("new_clicks") > 0)
        .withColumn("user", struct("user_id"))
    )
    lifetime_clicks = running_sum("new_clicks")
    with_lifetime = scan(
        _bucket_by_time(deltas),
        ["user"],
        ["processed_at"],
        lifetime_clicks=lifetime_clicks,
    )
    return with_lifetime.select(
        "processed_at", "user_id", "new_clicks", "lifetime_clicks", "is_reset"
    )


def _with_previous_total(documents: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Pair each user's ``total`` in a snapshot with their total in the previous one (``before``).

    Users present in either snapshot are included.
    """
    totals = documents.groupBy("processed_at", "user_id").agg(
        F.max("total_clicks").alias("total")
    )
    zero = lit(0).cast("long")
    current_and_next_rows = stack(
        lit(2), "processed_at", "total", zero, "next_at", zero, "total"
    )
    return (
        lookup_join(totals, snapshots, ["processed_at"])
        .select(
            "user_id", current_and_next_rows.alias("processed_at", "total", "before")
        )
        .filter(isnotnull("processed_at"))
        .groupBy("processed_at", "user_id")
        .agg(F.sum("total").alias("total"), F.sum("before").alias("before"))
    )


def _bucket_by_time(df: DataFrame) -> DataFrame:
    return slice_by_counter(df, unix_micros("processed_at"), _SNAPSHOT_BUCKET_BITS)
