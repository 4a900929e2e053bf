"""Tests for iterative graph algorithms on slow-converging inputs: long chains, hubs and cycles."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from streamlens.analytics.baskets import compute_conversion_probability
from streamlens.operators.graph import connected_components, propagate, shortest_paths
from tests.support import make_archived_events, timestamp_at, frame, collect_sorted_rows

EDGES_SCHEMA = "src INT, dst INT"


def test_propagate_meets_relative_tolerance_for_small_values(spark, either_size):
    chain = [(n, n + 1, 0.1) for n in range(12)]
    cycles = [(0, 13, 0.5), (13, 14, 0.99), (14, 13, 0.99), (0, 15, 0.2), (15, 15, 0.3)]
    edges = [*chain, *cycles, (16, 0, 0.5)]
    matrix = np.eye(17)
    for src, dst, weight in edges:
        matrix[dst, src] -= weight
    expected = np.linalg.solve(matrix, 2 * np.eye(17)[0])

    seeds_df = frame(spark, [(0, 2.0)], "node INT, seed DOUBLE")
    result_df = propagate(
        frame(spark, edges, f"{EDGES_SCHEMA}, weight DOUBLE"), seeds_df, 1e-4
    )
    assert dict(collect_sorted_rows(result_df)) == pytest.approx(
        dict(enumerate(expected[:16])), rel=1e-4, abs=0
    )


@pytest.mark.parametrize("loops", [[3], [3, 4], [11]])
def test_conversion_probability_converges_quickly_on_cyclic_bot_traffic(
    spark, caplog, loops
):
    # Each cycle exits once to a basket add and once to a drop-off, so every probability is 0.5.
    events = []
    for user_id, (cycle_length, converts) in enumerate(product(loops, [True, False])):
        views = [
            ("view", f"/{cycle_length}/{step % cycle_length}")
            for step in range(200 * cycle_length)
        ]
        steps = enumerate(views + [("click", "/basket/add")] * converts)
        events += [
            (user_id, timestamp_at(seconds=second), *step) for second, step in steps
        ]
    with caplog.at_level("DEBUG", "streamlens.operators.graph"):
        probabilities = collect_sorted_rows(
            compute_conversion_probability(make_archived_events(spark, *events)),
            "reach",
        )
    assert [probability for (probability,) in probabilities] == pytest.approx(
        [0.5] * sum(loops) + [1], rel=0.001
    )
    num_iterations, _ = caplog.records[-1].args
    assert num_iterations <= 56


def test_shortest_paths_follows_long_chain_and_breaks_ties_by_smallest_predecessor(
    spark,
):
    diamond = [(0, 102), (0, 101), (102, 103), (101, 103), (103, 0), (5, 103)]
    edges_df = frame(
        spark, [*pairwise(range(17)), *diamond, (3, 3), (200, 0)], EDGES_SCHEMA
    )
    result_df = shortest_paths(edges_df, frame(spark, [(0,)], "node INT"))
    expected_chain = [(n, n, n - 1) for n in range(1, 17)]
    assert collect_sorted_rows(result_df) == [
        (0, 0, None),
        *expected_chain,
        (101, 1, 0),
        (102, 1, 0),
        (103, 2, 101),
    ]


def test_connected_components_handles_shuffled_chain_and_hub(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [*pairwise(chain), *((150, n) for n in range(100, 200)), (7, 7), (500, 500)]
    components = collect_sorted_rows(
        connected_components(frame(spark, edges, EDGES_SCHEMA))
    )
    assert components == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in range(101, 200)
    ]


def test_connected_components_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert (
        collect_sorted_rows(connected_components(frame(spark, [], EDGES_SCHEMA))) == []
    )
    assert spark.conf.getAll == original_conf
