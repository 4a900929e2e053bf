"""Link similar members within groups of any size, without materializing all pairs.

Members are compared inside tasks, in *tiles* of one or two blocks. A pair is skipped once its
members are in the same connected component, and each tile emits one edge per member.

A group that fits in one block is a single tile. Larger groups take two passes. The first compares
each block with itself and with the group's leader; members connected to the leader form the
*core*. The second compares only the non-core members against every block. A large cluster of near
duplicates therefore takes linear work, while every pair that could change the result is checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    try_subtract,
    when,
    xxhash64,
)

from streamlens.llm.arrays import (
    offsets_to_row_indices,
    run_offsets,
    union_sets,
    rebatch_by_group,
)
from streamlens.operators.lookups import lookup_join
from streamlens.storage import materialize

# Takes a batch and returns a vectorized similarity predicate over pairs of its row indices.
PairPredicateFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Rows on the same side of a tile are not compared, unless their side is this sentinel.
_NO_SIDE = -1


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, make_predicate: PairPredicateFactory
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same components as all similar pairs within groups.

    ``members`` has the integer columns ``group`` and ``id``, ``load`` (the fraction of a block the
    member occupies) and an integer ``standing`` (the highest in a group marks its leader).
    ``payloads`` has one row per ``id`` with the columns that ``make_predicate`` reads.
    """
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        ceil(F.sum("load")).alias("blocks"),
        max_by("id", "standing").alias("leader"),
    )
    candidate_groups = materialize(groups.filter("size > 1").drop("size"))
    is_leader = col("id") == col("leader")
    block_ids = when(is_leader, _index_range("blocks")).otherwise(
        array(_hash_block_id("blocks"))
    )
    assignments = lookup_join(members, candidate_groups, ["group"]).withColumn(
        "block", explode(block_ids)
    )
    assignments = assignments.withColumns(
        {"partner": col("block"), "is_core": is_leader}
    )
    compared = _compare(assignments, payloads, make_predicate)

    multi_block_members = compared.filter("blocks > 1").drop("root").distinct()
    unresolved_groups = materialize(
        multi_block_members.groupBy("group")
        .agg(
            ceil(F.sum(when(~col("is_core"), col("load")))).alias("outer"),
            ceil(F.sum(when(col("is_core"), col("load")))).alias("inner"),
        )
        .filter("outer > 0")
    )
    if not unresolved_groups.isEmpty():
        is_core, outer = col("is_core"), col("outer")
        block = when(is_core, outer + _hash_block_id("inner")).otherwise(
            _hash_block_id("outer")
        )
        partners = _index_range(when(is_core, outer).otherwise(outer + col("inner")))
        assignments = lookup_join(
            multi_block_members, unresolved_groups, ["group"]
        ).withColumn("block", block)
        assignments = assignments.withColumn("partner", explode(partners))
        compared = compared.union(_compare(assignments, payloads, make_predicate))
    return compared.filter("id != root").select("id", "root").toDF("src", "dst")


def _index_range(count: Column | str) -> Column:
    return sequence(lit(0), try_subtract(count, lit(1)))


def _hash_block_id(count_column: str) -> Column:
    return pmod(xxhash64("id"), count_column)


def _compare(
    assignments: DataFrame, payloads: DataFrame, make_predicate: PairPredicateFactory
) -> DataFrame:
    """Return each member's component ``root`` within its (``block``, ``partner``) tile."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, "tile"):
            is_core = rows["is_core"].to_numpy(zero_copy_only=False)
            roots = _find_components(
                rows["tile"].to_numpy(),
                rows["side"].to_numpy(),
                is_core,
                make_predicate(rows),
            )
            yield (
                rows.select(["group", "id", "load", "blocks"])
                .append_column("root", rows["id"].take(roots))
                .append_column("is_core", pa.array(np.isin(roots, roots[is_core])))
            )

    block_pair = least("block", "partner"), greatest("block", "partner")
    side = when(col("block") == col("partner"), _NO_SIDE).otherwise(col("block"))
    keyed = assignments.withColumns(
        {"tile": xxhash64("group", *block_pair), "side": side}
    )
    tiles = (
        keyed.select("tile", "side", "group", "id", "load", "blocks", "is_core")
        .join(payloads, "id")
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )
    schema = "group long, id long, load double, blocks long, root long, is_core boolean"
    return materialize(tiles.mapInArrow(compare_tiles, schema))


def _find_components(
    tiles: np.ndarray,
    sides: np.ndarray,
    is_core: np.ndarray,
    are_similar: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the lowest index in each row's component, comparing rows at increasing distances."""
    roots = np.arange(len(tiles))
    core_rows = np.flatnonzero(is_core)
    same_tile = tiles[core_rows[:-1]] == tiles[core_rows[1:]]
    union_sets(roots, core_rows[:-1][same_tile], core_rows[1:][same_tile])

    bounds = run_offsets(tiles)
    tile_ends = bounds[1:][offsets_to_row_indices(bounds)]
    rows = np.arange(len(tiles))
    for distance in range(1, np.diff(bounds).max()):
        rows = rows[rows + distance < tile_ends[rows]]
        is_comparable = (sides[rows] == _NO_SIDE) | (
            sides[rows] != sides[rows + distance]
        )
        left = rows[is_comparable & (roots[rows] != roots[rows + distance])]
        if len(left):
            left = left[are_similar(left, left + distance)]
            union_sets(roots, left, left + distance)
    return roots
