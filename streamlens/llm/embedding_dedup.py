"""Detect near-duplicate embeddings with a multi-pass sorted neighborhood search.

Each pass sorts the vectors by a key of concatenated random-hyperplane bits, which places similar
vectors close together (Charikar, "Similarity Estimation Techniques from Rounding Algorithms",
2002). Each vector is compared with the next ``window`` vectors in sort order, and the verified
pairs from all passes are unioned.

The window bounds the work without truncating runs (LSH buckets of vectors with the same key
prefix). If a run is longer than the window, the remainder is also compared, in tiles. Links are
counted without pairwise comparison in two cases: exact duplicates, and vectors in the same ball
(a dense, small-radius cluster).

A pair is counted only in the first pass in which it shares a run, so tasks return link counts and
a spanning forest. Only incidental matches between neighboring runs are emitted as explicit pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    expr,
    forall,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from streamlens.llm.arrays import union_sets
from streamlens.llm.classes import duplicates, find_exact_duplicates
from streamlens.llm.frames import deduplicate_by_id, anti_join
from streamlens.llm.projections import (
    NO_BALL,
    DenseBalls,
    SortPassConfig,
    normalize_rows,
)
from streamlens.llm.workers import prepare_workers
from streamlens.operators.lookups import lookup_join
from streamlens.operators.ordered import number_rows
from streamlens.storage import materialize

# Sorted rows are split into stretches (rank ranges) of this many windows. A tile spans one or two.
WINDOWS_PER_STRETCH = 8
# Passes run in batches of this size to bound the shuffle size.
PASSES_PER_WAVE = 16
# Approximate sample size for detecting dense balls. Missing one only affects performance.
SAMPLED_VECTORS = 2048

_MATMUL_BATCH_ROWS = 128
_MIN_SAMPLED_CLUSTER_SIZE = 4


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    window: int = 512,
    miss_rate: float = 1e-4,
    seed: int = 0,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return the integer id, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Vectors with the same dimension and ``label`` (ignored if None) are linked if their cosine
    similarity, in double precision, is at least ``threshold``. There are no false positives, and
    enough passes are run that a pair exactly at the threshold is missed with probability at most
    ``miss_rate``, regardless of table size. Each connected component is identified by its minimum
    id, and the vector with that id is marked as kept.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Rows are deduplicated by id, keeping the greatest vector.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1 and window > 0):
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, and window above 0"
        )
    prepare_workers(vectors.sparkSession)
    rows = vectors.select(col(id_column).cast("long"), vector, label or lit(0))
    rows = deduplicate_by_id(
        rows.toDF("id", "vector", "label"), "id", struct("vector", "label")
    )
    valid_rows = (
        rows.dropna()
        .filter(_is_finite_nonzero("vector"))
        .withColumns(
            {
                "group": xxhash64("label", size("vector")),
                "digest": xxhash64("label", "vector"),
                "checksum": xxhash64("vector", "label"),
            }
        )
    )
    exact_duplicates = find_exact_duplicates(valid_rows, ["digest", "checksum"])
    points, max_group_size = _build_weighted_points(
        valid_rows, exact_duplicates, threshold, window
    )

    passes = SortPassConfig.plan(max_group_size, window, threshold, miss_rate, seed)
    search = _SortedNeighborhoodSearch(
        passes, window, WINDOWS_PER_STRETCH * window, threshold
    )
    edges = search.links(points).union(_link_duplicates_and_balls(points))

    degrees = edges.groupBy(col("id").alias("original")).agg(
        F.sum("links").alias("links")
    )
    components = duplicates(
        edges.select("id", "other").toDF("src", "dst"), exact_duplicates
    )
    members = (
        rows.select(col("id").alias("key"))
        .join(exact_duplicates, "key", "left")
        .join(components, "key", "left")
        .withColumn("original", coalesce("original", "key"))
    )
    return lookup_join(members, materialize(degrees), ["original"], "left").select(
        col("key").alias(id_column),
        zeroifnull("links").alias("n_links"),
        coalesce("component", "key").alias("component_id"),
        isnull("component").alias("kept"),
    )


def _is_finite_nonzero(vector_column: str) -> Column:
    is_finite = forall(vector_column, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector_column, lambda value: value != 0)


def _build_weighted_points(
    valid_rows: DataFrame, exact_duplicates: DataFrame, threshold: float, window: int
) -> tuple[DataFrame, int]:
    """Return distinct vectors with ``weight`` (row count) and ``ball``, and the max group size."""
    duplicate_counts = exact_duplicates.groupBy(col("original").alias("id")).count()
    distinct = anti_join(valid_rows, col("id"), exact_duplicates).select(
        "id", "group", "vector"
    )
    group_sizes = distinct.groupBy("group").count()
    total, max_group_size = group_sizes.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()

    stride = total // SAMPLED_VECTORS + 1
    sampled_rows = distinct.filter(pmod(xxhash64("id"), lit(stride)) == 0)
    sample = sampled_rows.limit(2 * SAMPLED_VECTORS).toArrow()
    balls = DenseBalls.find(
        normalize_rows(sample["vector"].combine_chunks()),
        sample["group"].to_numpy(),
        threshold,
        crowd=max(_MIN_SAMPLED_CLUSTER_SIZE, window / stride),
    )

    @arrow_udf("long")
    def assign_ball(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        return pa.array(balls.locate(normalize_rows(vectors), groups.to_numpy()))

    weighted = distinct.join(duplicate_counts, "id", "left").withColumn(
        "weight", zeroifnull("count") + 1
    )
    return (
        materialize(
            weighted.drop("count").withColumn("ball", assign_ball("vector", "group"))
        ),
        max_group_size,
    )


def _link_duplicates_and_balls(points: DataFrame) -> DataFrame:
    """Return the links between exact duplicates and between points in the same ball.

    The output schema matches :meth:`_SortedNeighborhoodSearch.links`.
    """
    ball_points = points.filter(col("ball") != NO_BALL).drop("vector")
    ball_stats = ball_points.groupBy("ball").agg(
        F.min("id").alias("other"), F.sum("weight").alias("total")
    )
    members = lookup_join(ball_points, materialize(ball_stats), ["ball"])
    duplicate_links = points.filter("weight > 1").select("id", "id", col("weight") - 1)
    ball_links = members.select("id", "other", col("total") - col("weight"))
    return ball_links.union(duplicate_links).toDF("id", "other", "links")


@dataclass(frozen=True)
class _SortedNeighborhoodSearch:
    passes: SortPassConfig
    window: int
    stretch: int
    threshold: float

    def links(self, points: DataFrame) -> DataFrame:
        """Return rows of ``id``, a connected id ``other``, and a partial ``links`` count."""
        pass_ids = range(self.passes.count)
        pass_batches = (
            pass_ids[start : start + PASSES_PER_WAVE]
            for start in pass_ids[::PASSES_PER_WAVE]
        )
        edges = reduce(
            DataFrame.union, (self._wave(points, batch) for batch in pass_batches)
        )
        incidental_edges = edges.filter("is_chance").distinct()
        return edges.filter("NOT is_chance").union(incidental_edges).drop("is_chance")

    def _wave(self, points: DataFrame, pass_ids: range) -> DataFrame:
        def get_stretch_ids(start_column: str, end_column: str) -> Column:
            stretch_ids = sequence(
                *(
                    expr(f"{bound} div {self.stretch}")
                    for bound in (start_column, end_column)
                )
            )
            return when(col(start_column) <= col(end_column), stretch_ids).otherwise(
                array()
            )

        stretch_id = expr(f"rank div {self.stretch}")
        neighbor_stretches = array_union(
            get_stretch_ids("back_from", "back_to"), get_stretch_ids("on_from", "on_to")
        )
        tile_assignments = self._reaches(self._ordered(points, pass_ids)).withColumn(
            "met", explode(neighbor_stretches)
        )
        tile_key = least(stretch_id, "met").alias("earlier"), greatest(
            stretch_id, "met"
        ).alias("later")
        rows = tile_assignments.select(
            *tile_key, "id", "pass", "rank", "on_from", "on_to"
        ).join(points, "id")

        def compare_tile(tile_rows: pa.Table) -> pa.Table:
            return self._compare(tile_rows)

        schema = "id long, other long, links long, is_chance boolean"
        return materialize(
            rows.groupBy("earlier", "later").applyInArrow(compare_tile, schema)
        )

    def _ordered(self, points: DataFrame, pass_ids: range) -> DataFrame:
        """Assign each point a ``rank`` per pass, keeping a ball's points adjacent within a run."""

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                units = normalize_rows(batch["vector"])
                passthrough = {name: batch[name] for name in ("id", "group", "ball")}
                for pass_id in pass_ids:
                    keys = self.passes.keys(units, pass_id)
                    run_columns = {
                        "pass": np.full(len(keys), pass_id),
                        "run": self.passes.runs(keys),
                    }
                    yield pa.record_batch({**passthrough, **run_columns, "key": keys})

        schema = "id long, group long, ball long, pass long, run long, key long"
        sort_columns = ["pass", "group", "run", "ball", "key", "id"]
        return number_rows(
            points.mapInArrow(project, schema), "rank", order=sort_columns
        )

    def _reaches(self, ranked: DataFrame) -> DataFrame:
        """Add the preceding and following rank ranges to compare each point against.

        The ranges cover the point's window and run, excluding its own ball.
        """
        run_key = ["pass", "group", "run"]
        long_runs = materialize(
            ranked.groupBy(*run_key, "ball")
            .agg(F.min("rank").alias("ball_from"), F.max("rank").alias("ball_to"))
            .withColumn(
                "run_from", F.min("ball_from").over(Window.partitionBy(*run_key))
            )
            .withColumn("run_to", F.max("ball_to").over(Window.partitionBy(*run_key)))
            .filter(col("run_to") - col("run_from") > self.window)
        )
        rank = col("rank")
        in_ball = col("ball") != NO_BALL
        return lookup_join(ranked, long_runs, [*run_key, "ball"], "left").withColumns(
            {
                "back_from": greatest(least(rank - self.window, "run_from"), lit(0)),
                "back_to": least(rank, when(in_ball, col("ball_from"))) - 1,
                "on_from": greatest(rank, when(in_ball, col("ball_to"))) + 1,
                "on_to": greatest(rank + self.window, "run_to"),
            }
        )

    def _compare(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("rank")
        units = normalize_rows(tile["vector"].combine_chunks())
        ids, weights, pass_ids = (
            tile[name].to_numpy() for name in ("id", "weight", "pass")
        )
        get_runs = cache(lambda: self.passes.all_runs(units))
        roots = np.arange(len(tile))
        counts = np.zeros(len(tile), np.int64)
        incidental_pairs = [np.zeros((2, 0), np.int64)]
        for pairs in self._verified_pairs(tile, units):
            same_run = get_runs()[pairs[0]] == get_runs()[pairs[1]]
            shares_any_run = same_run.any(axis=1)
            counted_pairs = pairs[
                :, shares_any_run & (same_run.argmax(axis=1) == pass_ids[pairs[0]])
            ]
            np.add.at(
                counts, counted_pairs.ravel(), weights[counted_pairs[::-1].ravel()]
            )
            union_sets(roots, *counted_pairs)
            incidental_pairs += [
                pairs[:, ~shares_any_run],
                pairs[::-1, ~shares_any_run],
            ]

        linked, (src, dst) = np.flatnonzero(counts), np.concatenate(
            incidental_pairs, axis=1
        )
        return pa.table(
            {
                "id": ids[np.append(linked, src)],
                "other": ids[np.append(roots[linked], dst)],
                "links": np.append(counts[linked], weights[dst]),
                "is_chance": np.arange(len(linked) + len(src)) >= len(linked),
            }
        )

    def _verified_pairs(
        self, tile: pa.Table, units: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield index pairs of linked, in-range rows between the earlier and later stretches."""
        columns = "rank", "on_from", "on_to", "pass", "group", "ball"
        ranks, forward_from, forward_to, pass_ids, groups, balls = (
            tile[name].to_numpy() for name in columns
        )
        earlier_end = ranks.searchsorted(
            (tile["earlier"][0].as_py() + 1) * self.stretch
        )
        later_start = ranks.searchsorted(tile["later"][0].as_py() * self.stretch)
        for start in range(0, earlier_end, _MATMUL_BATCH_ROWS):
            batch = slice(start, min(start + _MATMUL_BATCH_ROWS, earlier_end))
            low = max(ranks.searchsorted(forward_from[batch].min()), later_start)
            high = ranks.searchsorted(forward_to[batch].max(), "right")
            is_similar = units[batch] @ units[low:high].T >= self.threshold
            left, right = np.add(np.nonzero(is_similar), [[start], [low]])
            in_range = (forward_from[left] <= ranks[right]) & (
                ranks[right] <= forward_to[left]
            )
            comparable = (pass_ids[left] == pass_ids[right]) & (
                groups[left] == groups[right]
            )
            uncounted = (balls[left] == NO_BALL) | (balls[left] != balls[right])
            if (mask := in_range & comparable & uncounted).any():
                yield np.stack([left[mask], right[mask]])
