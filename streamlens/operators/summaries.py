"""Mergeable, bounded-size sketches and exact quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    floor,
    hll_sketch_agg,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

from streamlens.operators.ordered import slice_by_counter, running_sum, scan

# 2 ** 14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCHES_PER_MERGE = 64


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch; merge sketches with ``hll_union_agg``."""
    return hll_sketch_agg(value, _SKETCH_BITS)


def frequent_items(
    df: DataFrame, item: str, weight: str, num_counters: int
) -> DataFrame:
    """Reduce weighted items to a Misra-Gries summary of at most ``num_counters + 1`` rows.

    The input may mix new items with rows of earlier summaries. After any number of merges, an
    item's weight is underestimated by at most ``1 / (num_counters + 1)`` of the total weight, which
    also bounds the weight of any omitted item (Agarwal et al., "Mergeable Summaries", 2012).
    """
    totals = df.groupBy(item).agg(F.sum(weight).alias(weight))
    top_items = totals.orderBy(desc(weight), item).limit(num_counters + 1)
    window = Window.partitionBy()
    decrement = when(
        count("*").over(window) > num_counters, F.min(weight).over(window)
    ).otherwise(0)
    return top_items.withColumn(weight, col(weight) - decrement)


def sketch_item_counts(df: DataFrame, item: str, max_tracked: int) -> DataFrame:
    """Return the row count (``total``) and frequent ``items`` for each group of input partitions.

    Each task builds a fixed-size sketch, so no count per distinct item is stored or shuffled.
    An item's ``count`` is overestimated by at most ``3 / max_tracked`` of the total, and the count
    of an unlisted item is at most twice that bound.
    """
    task_group = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    top_items = call_function(
        "approx_top_k", col(item), lit(max_tracked), lit(max_tracked)
    )
    grouped = df.withColumn("_tasks", task_group).groupBy("_tasks")
    return grouped.agg(count("*").alias("total"), top_items.alias("items")).drop(
        "_tasks"
    )


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value: str, percent: int
) -> DataFrame:
    """Return each key's smallest integer ``value`` whose cumulative share reaches ``percent``.

    Uses a sliced histogram, so unlike ``percentile_disc`` it never holds a whole group in memory.
    Null values are ignored, and keys with only null values are omitted.
    """
    histogram = df.filter(isnotnull(value)).groupBy(*keys, value).count()
    cumulative = scan(
        slice_by_counter(histogram, value),
        keys,
        [value],
        below=running_sum("count"),
        above=running_sum("count", "after"),
    )
    reaches_percentile = col("below") * (100 - percent) >= col("above") * percent
    return (
        cumulative.filter(reaches_percentile)
        .groupBy(*keys)
        .agg(F.min(value).alias(value))
    )
