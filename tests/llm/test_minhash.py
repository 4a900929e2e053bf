"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from streamlens.llm import frames, minhash
from streamlens.llm.linking import find_spanning_edges
from streamlens.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from streamlens.llm.workers import prepare_workers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_clashing_columns_kept,
    make_documents,
    min_reachable_ids,
    with_clashing_columns,
    words,
)
from tests.support import sort_rows, collect_sorted_rows


def shingles(text):
    tokens = re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def brute_force(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    cluster_ids = min_reachable_ids(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), cluster_ids[n], cluster_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(tokens, num_edits, seed):
    edited = list(tokens)
    for pos, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(num_edits, seed),
    ):
        edited[pos] = word
    return " ".join(edited)


def corpus():
    base_words = words(120, "base")
    sliding_words = words(400, "tape")
    long_doc_words = words(30_000, "x")
    boundary_words = words(44, 1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["one two", "ONE\ttwo", "one two three", "É", "é"],
        *(apply_random_edits(base_words, i % 7, i) for i in range(70)),
        *(" ".join(sliding_words[start : start + 100]) for start in range(0, 300, 12)),
        *(" ".join(base_words[:60] + words(40, f"tail {i}")) for i in range(15)),
        *(
            " ".join(part)
            for part in (boundary_words, boundary_words[:34], boundary_words[11:])
        ),
        *(
            apply_random_edits(long_doc_words, num_edits, num_edits)
            for num_edits in (0, 500, 2000)
        ),
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark):
    assert collect_sorted_rows(
        find_near_duplicates(make_documents(spark, corpus()))
    ) == brute_force(corpus())


def test_clusters_match_brute_force_when_groups_span_tiles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 6)
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    assert collect_sorted_rows(
        find_near_duplicates(make_documents(spark, corpus()))
    ) == brute_force(corpus())


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    base_words = words(100, "base")
    texts = [
        apply_random_edits(base_words, 1, 0),
        apply_random_edits(base_words, 0, 0),
        None,
        None,
        "other",
    ]
    extra_rows = [(0, texts[0]), (4, "another"), (None, texts[0])]
    deduped_rows = drop_near_duplicates(
        with_clashing_columns(make_documents(spark, texts, extra_rows))
    ).collect()
    assert_clashing_columns_kept(deduped_rows)
    assert sort_rows(row[:2] for row in deduped_rows) == [
        (0, texts[0]),
        (2, None),
        (3, None),
        (4, "other"),
        (None, texts[0]),
    ]


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    hasher = MinHash()
    base_words = words(1000, "base")
    texts = [apply_random_edits(base_words, n, n) for n in range(30)] + [
        " ".join(words(1000, "other"))
    ]
    sketches = hasher.fold(hasher.sample(*hasher.shingle_sets(pa.array(texts))))
    estimates = hasher.estimate(sketches, sketches[:1])
    base_shingles = shingles(texts[0])
    expected = np.array(
        [
            len(base_shingles & other) / len(base_shingles | other)
            for other in map(shingles, texts)
        ]
    )
    assert estimates[0] == 1 and estimates[-1] < 0.4
    assert np.abs(estimates - expected)[:-1].mean() < 0.03


def test_comparison_count_is_linear_for_large_group_of_similar_members(spark):
    prepare_workers(spark)
    comparison_count = spark.sparkContext.accumulator(0)

    def make_comparator(rows):
        def are_similar(left, right):
            comparison_count.add(len(left))
            return np.ones(len(left), bool)

        return are_similar

    members_df = spark.range(3000).selectExpr(
        "id", "0L AS group", "0.02D AS load", "id AS standing"
    )
    edges = collect_sorted_rows(
        find_spanning_edges(members_df, spark.range(3000), make_comparator)
    )
    assert set(min_reachable_ids(range(3000), edges).values()) == {0}
    assert comparison_count.value < 2 * 3000


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="percent"):
        MinHash(percent=0)
    with pytest.raises(ValueError, match="multiple of 64"):
        MinHash(sketch_bits=100)
