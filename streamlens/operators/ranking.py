"""Latest-record and top-N operators. All of them prune rows on the map side, before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row by ``order`` for each key, preserving its null values."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_winner")
    return df.groupBy(*keys).agg(latest).select(*keys, "_winner.*").select(*df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, ranked from 1 in ``place``.

    Spark plans this as a group limit on both sides of the shuffle, so each task contributes at
    most ``n`` rows to a group, regardless of the group's size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)


def latest_n(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the latest ``n`` rows by ``order``, ranked from 1 in ``recency``."""
    descending = [desc(name) for name in order]
    latest = df.orderBy(*descending).limit(n)
    return latest.withColumn("recency", row_number().over(Window.orderBy(*descending)))


def latest_n_distinct(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the latest ``n`` distinct rows, ranked as in :func:`latest_n`.

    Only candidate rows are shuffled. Rows in different hash buckets are distinct, so the
    ``n``-th largest bucket maximum is a lower bound for every row in the result.
    """
    bucket = pmod(xxhash64(*order), lit(16 * n))
    bucket_maxima = (
        df.groupBy(bucket).agg(F.max(order[0]).alias("leader")).select("leader")
    )
    threshold = bucket_maxima.orderBy(desc("leader")).offset(n - 1).limit(1).scalar()
    candidates = df.filter(coalesce(col(order[0]) >= threshold, lit(True)))
    return latest_n(candidates.distinct(), order, n)
