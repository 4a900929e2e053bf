"""Iterative graph algorithms over an edge table with the columns ``src`` and ``dst``.

Each step is a join followed by an aggregation. The edges are shuffled once and then keep their
partitioning. A high-degree node's incoming values are combined on the map side and its outgoing
edges are salted across tasks, so no task holds a whole neighbourhood. Every few steps the state is
materialized to shared storage, and only a few convergence metrics are collected to the driver. No
loop has an iteration limit that could truncate a result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from streamlens.operators.lookups import (
    SALT,
    HotKeys,
    estimated_bytes,
    fits_broadcast,
    lookup_join,
)
from streamlens.session import estimate_partition_count, session_settings
from streamlens.storage import cached, materialize, materialize_with_metrics

_log = logging.getLogger(__name__)

_STEPS_PER_WRITE = 8
# The extrapolation window doubles, up to _MAX_MEMORY steps, whenever a round fails to reduce the
# error by a factor of _GOOD_GAIN.
_MAX_MEMORY, _GOOD_GAIN = 64, 4
_EDGE_BYTES_PER_PARTITION = 32 << 20


def _fixed_partition_settings(edges: DataFrame) -> AbstractContextManager:
    """Make all steps share generated code and a partition count sized to materialized ``edges``."""
    spark = edges.sparkSession
    partitions = estimate_partition_count(
        spark, estimated_bytes(edges), _EDGE_BYTES_PER_PARTITION
    )
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return session_settings(spark, settings)


@contextmanager
def _edge_joiner(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins one row per ``src`` to its materialized outgoing ``edges``."""
    with _fixed_partition_settings(edges):
        hot_keys = HotKeys.find(edges, ["src"])
        join_keys = ["src", SALT] if hot_keys else ["src"]
        salted_edges = hot_keys.split(edges, F.hash("dst")) if hot_keys else edges
        with cached(salted_edges.repartition(*join_keys)) as cached_edges:

            def join_edges(nodes: DataFrame) -> DataFrame:
                salted_nodes = hot_keys.repeat(nodes) if hot_keys else nodes
                return cached_edges.join(salted_nodes.hint("shuffle_hash"), join_keys)

            yield join_edges


def propagate(edges: DataFrame, seeds: DataFrame, tolerance: float) -> DataFrame:
    """Solve ``value(dst) = seed(dst) + sum(weight * value(src))`` to a relative ``tolerance``.

    ``edges`` also has a ``weight``, and ``seeds`` has ``node`` and ``seed``. Both numbers are
    positive, and flow must decay around every cycle that it enters. Returns ``node`` and ``value``
    for the nodes reachable from a seed.
    """
    # Every node gets a zero-weight self-loop, which adds its seed and carries its earlier values
    # forward, so that a step only needs the edges. Only self-loops have a non-null seed.
    seeded = seeds.select("node", "seed").union(edges.select("dst", lit(0.0)))
    self_loops = (
        seeded.groupBy("node").sum("seed").select("node", "node", lit(0.0), "sum(seed)")
    )
    unseeded = edges.select("src", "dst", "weight", lit(None).alias("seed"))
    edges = materialize(unseeded.union(self_loops))
    if fits_broadcast(edges):
        return _propagate_with_extrapolation(edges, tolerance)

    # On a large graph, iterating on integer ids soon outweighs the cost of the joins to assign them.
    nodes = edges.select(explode(array("src", "dst")).alias("name")).distinct()
    node_ids = materialize(nodes.withColumn("number", monotonically_increasing_id()))
    for endpoint in ("src", "dst"):
        with_ids = lookup_join(
            edges, node_ids.withColumnRenamed("name", endpoint), [endpoint]
        )
        edges = materialize(
            with_ids.drop(endpoint).withColumnRenamed("number", endpoint)
        )
    values = _propagate_with_extrapolation(edges, tolerance).withColumnRenamed(
        "node", "number"
    )
    return values.join(node_ids, "number").select(col("name").alias("node"), "value")


def _propagate_with_extrapolation(edges: DataFrame, tolerance: float) -> DataFrame:
    """Propagate values, restarting every few steps from the best combination of recent iterates.

    This is reduced rank extrapolation, a form of restarted GMRES. Flow around a few cycles is
    summed at once, however slowly it decays. Each node also keeps its unextrapolated total in
    ``plain``, which scales the error and ensures convergence no later than with plain iteration.
    """
    state = (
        edges.filter("seed > 0")
        .select("src", "seed", "seed")
        .toDF("src", "plain", "value")
    )
    steps, window_size, error = 0, _STEPS_PER_WRITE, math.inf
    with _edge_joiner(edges) as join_edges:
        while error > tolerance:
            history, steps = (
                _run_propagation_steps(state, join_edges, window_size),
                steps + window_size,
            )
            weights = _min_residual_weights(history, window_size)
            residuals = (
                _weighted_sum(weights, _relative_residuals(window_size)),
                try_divide("growth", "plain"),
            )
            mixed_norm, plain_norm = history.agg(
                *(zeroifnull(F.max(F.abs(r))) for r in residuals)
            ).first()
            iterates = [col(f"value_{step + 1}") for step in range(window_size)]
            # A residual within some fraction of every plain total gives an error of at most
            # ``steps + 1`` times that fraction of every true value.
            previous_error, error = error, min(mixed_norm, plain_norm) * (steps + 1)
            value = (
                col("plain")
                if plain_norm < mixed_norm and error <= tolerance
                else _weighted_sum(weights, iterates)
            )
            state = history.select("src", "plain", value.alias("value"))
            _log.debug("after %d steps the relative error is at most %g", steps, error)
            if error * _GOOD_GAIN > previous_error:
                window_size = min(2 * window_size, _MAX_MEMORY)
    return state.select(col("src").alias("node"), "value")


def _run_propagation_steps(
    state: DataFrame, join_edges: Callable[[DataFrame], DataFrame], steps: int
) -> DataFrame:
    """Run ``steps`` steps. ``value_0`` is the initial value and ``value_i`` that after step i."""

    def inflow(name: str) -> Column:
        return F.sum(col(name) * col("weight") + zeroifnull("seed"))

    def carry_forward(name: str) -> Column:
        return F.sum(when(isnull("seed"), 0.0).otherwise(col(name)))

    names = [f"value_{step}" for step in range(steps + 1)]
    aggregations = [
        *(
            carry_forward(next_name).alias(name)
            for name, next_name in zip(names, names[1:])
        ),
        inflow(names[-1]).alias(names[-1]),
        inflow("plain").alias("plain"),
        (inflow("plain") - carry_forward("plain")).alias("growth"),
    ]
    state = state.select("src", "plain", *(col("value").alias(name) for name in names))
    for step in range(1, steps + 1):
        state = join_edges(state).groupBy(col("dst").alias("src")).agg(*aggregations)
        if step % _STEPS_PER_WRITE == 0:
            state = materialize(state)
    return state


def _relative_residuals(steps: int) -> list[Column]:
    """Return each step's increment (the residual before it) as a fraction of the plain total."""
    values = [col(f"value_{step}") for step in range(steps + 1)]
    return [
        try_divide(after - before, "plain") for before, after in zip(values, values[1:])
    ]


def _weighted_sum(weights: Sequence[float], values: Sequence[Column]) -> Column:
    terms = array(*(weight * value for weight, value in zip(weights, values)))
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _min_residual_weights(history: DataFrame, steps: int) -> list[float]:
    """Return the weights, summing to 1, that minimise the combined residual's sum of squares."""
    residuals = history.select(array(*_relative_residuals(steps)).alias("changes"))
    products = (F.sum(col("col") * col("changes")[step]) for step in range(steps))
    gram = np.zeros((steps, steps))
    for row in (
        residuals.select("*", posexplode("changes"))
        .groupBy("pos")
        .agg(*products)
        .collect()
    ):
        gram[row[0]] = row[1:]
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return np.eye(steps)[norms.argmin()].tolist()
    # The residuals are often linearly dependent, so add a small regularisation term.
    cosines = gram / norms / norms[:, None] + 1e-14 * steps * np.eye(steps)
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from the distinct ``node`` values of ``sources``.

    Returns ``node``, ``depth`` and ``via`` for every node reached, where ``via`` is its smallest
    predecessor on a shortest path. Each level joins only its frontier to the edges, so every edge
    is traversed at most once.
    """
    edges = materialize(edges.filter(col("src") != col("dst")).select("src", "dst"))
    null_via = lit(None).cast(sources.schema["node"].dataType).alias("via")
    visited = frontier = materialize(
        sources.select("node", lit(0).alias("depth"), null_via)
    )
    depth = 0
    with _edge_joiner(edges) as join_edges:
        while not frontier.isEmpty():
            depth += 1
            frontier = materialize(
                join_edges(frontier.select(col("node").alias("src")))
                .groupBy(col("dst").alias("node"))
                .agg(lit(depth).alias("depth"), F.min("src").alias("via"))
                .join(visited, "node", "left_anti")
            )
            visited = visited.union(frontier)
            if depth % _STEPS_PER_WRITE == 0:
                visited = materialize(visited)
    return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in it.

    That smallest node has no row of its own.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a chain takes a number of
    steps that is logarithmic in its length.
    """
    oriented = materialize(_orient_edges(edges))
    with _fixed_partition_settings(oriented):
        while True:
            arcs = oriented.union(oriented.select("dst", "src"))
            nodes, metrics = materialize_with_metrics(
                arcs.groupBy("src").agg(
                    F.min("dst").alias("least"), count("*").alias("degree")
                ),
                unsettled=count_if((col("least") < col("src")) & (col("degree") > 1)),
            )
            if not metrics["unsettled"]:
                return oriented.toDF("node", "component")

            anchors = nodes.select("src", least("src", "least")).toDF("dst", "anchor")
            anchored = lookup_join(oriented, anchors, ["dst"]).select("src", "anchor")
            large_star = materialize(anchored.distinct().toDF("src", "dst"))
            min_neighbours = large_star.groupBy("src").agg(F.min("dst").alias("anchor"))
            siblings = lookup_join(large_star, min_neighbours, ["src"]).select(
                "dst", "anchor"
            )
            oriented = materialize(
                _orient_edges(siblings.union(min_neighbours).toDF("src", "dst"))
            )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Point each edge from its larger to its smaller node, dropping duplicates and self-loops."""
    endpoints = greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()
