"""Tests for the masked language model: network, word counts and training on a synthetic grammar."""

import dataclasses
import math
import random

import numpy as np
import pytest

from streamlens.llm.pseudo_likelihood import score_documents, train_masked_model
from streamlens.llm.window_network import NetworkConfig, WindowNetwork
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_clashing_columns,
    words,
)
from tests.support import collect_sorted_rows

SMALL_SHAPE = NetworkConfig(radius=2, width=4, classes=3, class_size=4)
PHRASES = [words(4, seed) for seed in range(40)]


def sample_phrase_words(seed: int, phrases: int = 50) -> list[str]:
    return [
        word
        for phrase in random.Random(seed).choices(PHRASES, k=phrases)
        for word in phrase
    ]


@pytest.fixture
def network():
    n_weights = len(WindowNetwork(SMALL_SHAPE).weights)
    return WindowNetwork(SMALL_SHAPE, np.random.default_rng(0).normal(size=n_weights))


def test_context_window_excludes_target_and_respects_text_boundaries():
    contexts = SMALL_SHAPE.contexts(
        np.array([1, 2, 3, 4]), offsets=np.array([0, 3, 3, 4])
    )
    pad_id = SMALL_SHAPE.symbols
    assert (contexts % (pad_id + 1)).T.tolist() == [
        [pad_id, pad_id, 2, 3],
        [pad_id, 1, 3, pad_id],
        [1, 2, pad_id, pad_id],
        [pad_id] * 4,
    ]


def test_probabilities_sum_to_one_for_fixed_context(network):
    context = SMALL_SHAPE.contexts(np.arange(5), np.array([0, 5]))[
        :, [2] * SMALL_SHAPE.symbols
    ]
    symbols = np.random.default_rng(0).permutation(SMALL_SHAPE.symbols)
    assert np.exp(network.log_probabilities(context, symbols)).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    symbols = np.random.default_rng(1).integers(SMALL_SHAPE.symbols, size=40)
    contexts = SMALL_SHAPE.contexts(symbols, np.array([0, 15, 40]))

    def loss(delta):
        perturbed_network = WindowNetwork(SMALL_SHAPE, network.weights + delta)
        return -perturbed_network.log_probabilities(contexts, symbols).sum()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-5
        for delta in 1e-5 * np.eye(len(network.weights))
    ]
    assert network.gradient(contexts, symbols) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark):
    corpus = [" ".join(sample_phrase_words(seed)) for seed in range(1200)]
    model = train_masked_model(make_documents(spark, corpus + EDGE_CASE_TEXTS))
    held_out = sample_phrase_words(-5000, phrases=5000)
    variants = (
        held_out,
        random.Random(0).sample(held_out, len(held_out)),
        words(200, "never seen"),
    )
    docs_df = make_documents(
        spark, [*map(" ".join, variants), *EDGE_CASE_TEXTS], [(None, "a, b")] * 2
    )
    rows = collect_sorted_rows(score_documents(with_clashing_columns(docs_df), model))

    ordered_ppl, shuffled_ppl, unseen_ppl = (perplexity for *_, perplexity in rows[:3])
    assert ordered_ppl < 3 and 160 < shuffled_ppl < unseen_ppl
    assert rows[0][1] == len(held_out) and rows[0][2] == pytest.approx(
        -len(held_out) * math.log(ordered_ppl)
    )
    assert [row[1:] for row in rows[3:6]] == [(0, 0.0, None)] * 3
    assert all(-math.inf < log_likelihood < 0 for _, _, log_likelihood, _ in rows[6:])
    assert [row[:2] for row in rows[-2:]] == [(None, 3)] * 2


def test_joined_tail_counts_are_weighted_like_broadcast_counts(spark):
    config = NetworkConfig(classes=23, class_size=23)
    frequent_text = " ".join(
        word for n, word in enumerate(words(30, "frequent")) for _ in range(20 + n)
    )
    rare_words = ["aaaing", "bbbing", "cccing"]
    corpus_df = make_documents(spark, [frequent_text, "bbbing", *["cccing"] * 5])
    broadcast_model, join_model = (
        train_masked_model(corpus_df, config, max_listed=n) for n in (1000, 30)
    )
    assert broadcast_model.tail.isEmpty() and join_model.tail.count() == 2

    join_model = dataclasses.replace(join_model, weights=broadcast_model.weights)
    for model in (broadcast_model, join_model):
        scores = collect_sorted_rows(
            score_documents(make_documents(spark, rare_words), model),
            "doc_id",
            "log_likelihood",
        )
        unseen, seen_once, seen_five_times = (
            log_likelihood for _, log_likelihood in scores
        )
        assert unseen == pytest.approx(seen_once) and seen_five_times == pytest.approx(
            seen_once + math.log(5)
        )
