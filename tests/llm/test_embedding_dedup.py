"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

import itertools
import math

import numpy as np
import pytest

from streamlens.llm import embedding_dedup
from streamlens.llm.embedding_dedup import find_similar_vectors
from streamlens.llm.projections import NO_BALL, DenseBalls, SortPassConfig
from tests.llm.support import min_reachable_ids, with_clashing_columns
from tests.support import frame, collect_sorted_rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
]


def brute_force(rows):
    unit_vectors = {
        vec_id: (label, np.array(vector) / math.hypot(*vector))
        for vec_id, vector, label in rows
        if label is not None
        and not any(vector is invalid for invalid in INVALID_EMBEDDINGS)
    }
    edges = [
        (i, j)
        for (i, (label_a, a)), (j, (label_b, b)) in itertools.combinations(
            unit_vectors.items(), 2
        )
        if label_a == label_b and len(a) == len(b) and a @ b >= 0.93
    ]
    cluster_ids = min_reachable_ids(range(len(rows)), edges)
    endpoints = list(itertools.chain(*edges))
    return [
        (n, endpoints.count(n), cluster_ids[n], cluster_ids[n] == n)
        for n in range(len(rows))
    ]


def table():
    rng = np.random.default_rng(0)

    def sample_cluster(centre, count, noise, label):
        return [
            (row.tolist(), label)
            for row in centre + noise * rng.normal(size=(count, 8))
        ]

    dense_centre, sparse_centre = rng.normal(size=(2, 8))
    max_angle = math.acos(0.93)
    vectors = [
        *sample_cluster(dense_centre, 120, 0.02, 0),
        *sample_cluster(dense_centre, 40, 0.3, 0),
        *sample_cluster(dense_centre, 30, 0, 0),
        *sample_cluster(dense_centre, 3, 0, 1),
        *sample_cluster(dense_centre, 2, 0, None),
        *sample_cluster(sparse_centre, 80, 0.35, 1) * 2,
        *sample_cluster(0, 150, 1, 0),
        *(
            ([math.cos(a), math.sin(a)], 0)
            for a in (0, max_angle - 1e-9, 2 * max_angle - 2e-9, 3 * max_angle)
        ),
        *(([scale, scale, scale], 0) for scale in (1e-200, 1e200)),
        *((vector, 0) for vector in INVALID_EMBEDDINGS * 2),
    ]
    return [
        (n, *vectors[index]) for n, index in enumerate(rng.permutation(len(vectors)))
    ]


def test_edges_and_clusters_match_brute_force(spark):
    vectors_df = with_clashing_columns(frame(spark, table(), SCHEMA))
    assert collect_sorted_rows(find_similar_vectors(vectors_df)) == brute_force(table())


def test_finds_all_edges_when_runs_far_exceed_window(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "WINDOWS_PER_STRETCH", 2)
    result_df = find_similar_vectors(
        frame(spark, table(), SCHEMA), window=16, miss_rate=1e-7
    )
    assert collect_sorted_rows(result_df) == brute_force(table())


def test_handles_duplicate_and_null_ids_without_label_column(spark):
    rows = [(1, [1.0, 0.0], 1)] * 2 + [(2, [1.0, 0.1], None), (None, [1.0, 0.0], 1)]
    result_df = find_similar_vectors(frame(spark, rows, SCHEMA), label=None)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (None, 0, None, True),
    ]


@pytest.mark.parametrize("rows", [100, 10**5, 10**8])
def test_planned_passes_find_pairs_at_threshold_for_any_row_count(rows):
    passes = SortPassConfig.plan(
        rows, window=512, threshold=0.93, miss_rate=0.05, seed=0
    )
    bases = np.linalg.qr(np.random.default_rng(0).normal(size=(2000, 64, 2))).Q
    rotated = bases @ [0.93, math.sqrt(1 - 0.93**2)]
    in_same_run = (passes.all_runs(bases[:, :, 0]) == passes.all_runs(rotated)).any(
        axis=1
    )
    assert in_same_run.mean() > 0.93


def test_all_pairs_in_a_ball_meet_similarity_threshold():
    unit_vectors = np.random.default_rng(0).normal([3, 0, 0], 0.4, size=(500, 3))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    groups = np.zeros(500, np.int64)
    ball_ids = DenseBalls.find(unit_vectors, groups, 0.93, crowd=20).locate(
        unit_vectors, groups
    )
    assert (ball_ids == 0).sum() > 200 and (ball_ids == NO_BALL).any()
    for ball_id in set(ball_ids) - {NO_BALL}:
        assert (
            unit_vectors[ball_ids == ball_id] @ unit_vectors[ball_ids == ball_id].T
        ).min() >= 0.93
