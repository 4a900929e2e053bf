"""Integer range joins and filters that avoid full scans and cross joins."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    shiftright,
    when,
)

from streamlens.operators.lookups import lookup_join
from streamlens.operators.ordered import slice_by_counter, running_max, scan
from streamlens.storage import materialize

BLOCK = "_block"
_BLOCK_BITS = 6
# Grid cell widths, in bits of a block number. Two of the coarsest cells cover all 64-bit points.
_GRID_BITS = (0, 8, 16, 24, 32, 40, 48, 57)
_CELLS_PER_RANGE = 1024
# Limit the number of key buckets and gaps in a pushed-down predicate.
_PUSHED_LANES, _PUSHED_GAPS = 32, 32
# A narrower gap rarely spans a Parquet page, the smallest unit that a scan can skip.
_WIDE_GAP = 4096
LEAST, GREATEST = -(2**63), 2**63 - 1


def block_of(point: Column | str) -> Column:
    """Return the number of the block of 64 consecutive integers that contains ``point``."""
    return shiftright(point, _BLOCK_BITS)


def count_distinct_in_block(point: str) -> Column:
    """Count the distinct points per group, for groups that lie within one block.

    Unlike ``count_distinct``, this reduces each block to a 64-bit bitmap before the shuffle.
    """
    bit_index = col(point).bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    return bit_count(bit_or(bit_mask)).cast("long")


def in_range(point: str, start: str, end: str) -> Column:
    """Check whether ``start <= point < end``, treating a null bound as unbounded."""
    return (isnull(start) | (col(point) >= col(start))) & (
        isnull(end) | (col(point) < col(end))
    )


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR, using a balanced tree to keep the expression shallow."""
    if len(conditions) > 1:
        return any_of(conditions[::2]) | any_of(conditions[1::2])
    return conditions[0] if conditions else lit(False)


def merge_ranges(ranges: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Merge overlapping and adjacent ranges per key. Null bounds become the min or max long."""
    normalized = _normalize_ranges(ranges, col(key), start, end)
    gaps = _find_gaps(normalized)
    last_gap = normalized.groupBy("key").agg(
        F.max("end").alias("reach"), lit(GREATEST).alias("start")
    )
    boundaries = slice_by_counter(gaps.unionByName(last_gap), "start")
    merged = scan(boundaries, ["key"], ["start"], opened=running_max("start", "before"))
    return merged.select("key", "opened", "reach").dropna().toDF(key, start, end)


def _normalize_ranges(
    ranges: DataFrame, key: Column, start: str, end: str
) -> DataFrame:
    """Fill null bounds and keep the longest non-empty range for each ``key`` and ``start``."""
    bounds = coalesce(start, lit(LEAST)), coalesce(end, lit(GREATEST))
    non_empty = (
        ranges.select(key, *bounds).toDF("key", "start", "end").filter("start < end")
    )
    return non_empty.groupBy("key", "start").agg(F.max("end").alias("end"))


def _find_gaps(normalized: DataFrame) -> DataFrame:
    """Find each ``start`` that exceeds ``reach``, the maximum end of the key's earlier ranges.

    Each key's first range is included with a null ``reach``.
    """
    sliced = slice_by_counter(normalized, "start")
    with_max_end = scan(sliced, ["key"], ["start"], reach=running_max("end", "before"))
    return with_max_end.filter("reach IS NULL OR reach < start").select(
        "key", "reach", "start"
    )


def coarse_range_filter(
    ranges: DataFrame,
    key: str,
    point: str,
    start: str,
    end: str,
    max_extra_gaps: int = 0,
) -> Column:
    """Build a predicate that matches every point in ``ranges`` and few points far outside them.

    It compares only with literals, so it can be pushed down for file skipping, and excludes the
    widest gaps between ranges. The integer ``key`` must have low cardinality, like a partition ID.
    Up to ``max_extra_gaps`` more gaps are excluded if wide enough to justify the comparisons.
    """
    normalized = _normalize_ranges(ranges, col(key), start, end)
    spans = sorted(
        normalized.groupBy("key").agg(F.min("start"), F.max("end")).collect()
    )
    if not spans:
        return lit(False)
    # Group adjacent keys into buckets if there are too many for one predicate per key.
    first_key = spans[0][0]
    width = (
        1
        if len(spans) <= _PUSHED_LANES
        else (spans[-1][0] - first_key) // _PUSHED_LANES + 1
    )
    bounds: dict[int, list[int]] = {}
    for bucket, bucket_spans in groupby(
        spans, lambda span: (span[0] - first_key) // width
    ):
        _, starts, ends = zip(*bucket_spans)
        bounds[bucket] = [min(starts), max(ends)]

    gaps = _find_gaps(
        _normalize_ranges(
            ranges, expr(f"(`{key}` - {first_key}) DIV {width}"), start, end
        )
    )
    widest_gaps = gaps.dropna().orderBy(
        col("reach").cast("double") - col("start"), "key", "start"
    )
    for rank, (bucket, *gap) in enumerate(
        widest_gaps.limit(_PUSHED_GAPS + max_extra_gaps).collect()
    ):
        if rank < _PUSHED_GAPS or gap[1] - gap[0] >= _WIDE_GAP:
            bounds[bucket] += gap

    def build_bucket_filter(bucket: int) -> Column:
        min_key = first_key + bucket * width
        boundaries = sorted(bounds[bucket])
        in_bounds = in_any_range(point, list(zip(boundaries[::2], boundaries[1::2])))
        return col(key).between(min_key, min_key + width - 1) & in_bounds

    return any_of(list(map(build_bucket_filter, bounds)))


def in_any_range(point: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Check whether ``start <= point < end`` for any range, using a search tree of literals."""

    def build_sql(subset: Sequence[tuple[int, int]]) -> str:
        in_bounds = f"`{point}` >= {subset[0][0]} AND `{point}` < {max(end for _, end in subset)}"
        mid = len(subset) // 2
        return (
            f"{in_bounds} AND ({build_sql(subset[:mid])} OR {build_sql(subset[mid:])})"
            if mid
            else in_bounds
        )

    return expr(build_sql(sorted(ranges))) if ranges else lit(False)


def explode_ranges_by_block(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    point: str,
    start: str,
    end: str,
) -> DataFrame:
    """Explode each range into one row per block it touches that contains a point with its key.

    The result joins to the points on ``keys`` and ``BLOCK``, which distributes even a single key
    across the cluster. Each range is joined to the non-empty blocks on the finest grid where it
    spans few cells, so unbounded ranges and wide gaps between points add no cost.
    """
    bounded = ranges.withColumns(
        {
            "_first": block_of(coalesce(start, lit(LEAST))),
            "_last": block_of(coalesce(end, lit(GREATEST))),
        }
    ).filter("_first <= _last")
    width = col("_last") - col("_first")
    grid = coalesce(
        *(when(shiftright(width, b) < _CELLS_PER_RANGE, b) for b in _GRID_BITS)
    )
    range_cells = bounded.withColumn("_grid", grid).withColumn(
        "_cell", explode(sequence(_cell_of("_first"), _cell_of("_last")))
    )
    block_cells = (
        points.select(*keys, block_of(point).alias(BLOCK))
        .distinct()
        .withColumn("_grid", explode(lit(list(_GRID_BITS))))
        .withColumn("_cell", _cell_of(BLOCK))
    )
    return (
        range_cells.join(block_cells, [*keys, "_grid", "_cell"])
        .filter(col(BLOCK).between(col("_first"), col("_last")))
        .select(*ranges.columns, BLOCK)
    )


def filter_points_in_ranges(
    points: DataFrame, ranges: DataFrame, key: str, point: str, start: str, end: str
) -> DataFrame:
    """Keep the ``points`` that fall within any of their key's ``ranges``, which must be disjoint."""
    range_cols = (point, start, end)
    blocks = materialize(explode_ranges_by_block(ranges, points, [key], *range_cols))
    joined = lookup_join(
        points.withColumn(BLOCK, block_of(point)), blocks, [key, BLOCK]
    )
    return joined.filter(in_range(*range_cols)).select(*points.columns)


def _cell_of(block: str) -> Column:
    return call_function("shiftright", col(block), col("_grid"))
