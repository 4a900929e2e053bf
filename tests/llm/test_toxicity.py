"""Tests for the CRF against brute-force enumeration and the toxicity model on synthetic data."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from streamlens.llm.crf import TrainingBatch, CrfTagger, Tokens, forward_backward
from streamlens.llm.token_labels import tags_from_labels
from streamlens.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents,
    with_clashing_columns,
    words,
)
from tests.support import frame, collect_sorted_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["zorblax", "grümpf", "snivelwart"]
VOCABULARY = words(300, "vocabulary")


def make_text_with_insults(n_insults: int, seed: int, length: int = 60) -> str:
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=length) + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.mark.parametrize("length", [1, 2, 3, 6, 7])
@pytest.mark.parametrize("coupling", [-2.0, 3.0])
def test_marginals_match_brute_force_enumeration(length, coupling):
    scores = np.random.default_rng(length).normal(0, 2, length)
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=length)))
    adjacent_pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:]
    weights = np.exp(tag_sequences @ scores + coupling * adjacent_pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(scores, coupling)
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ adjacent_pairs / weights.sum())


def test_marginals_are_independent_of_batching():
    texts = [make_text_with_insults(2, seed) for seed in range(3)]
    tagger = CrfTagger()
    tagger.weights[1:] = np.random.default_rng(0).normal(size=len(tagger.weights) - 1)
    unbatched = [tagger.marginals(Tokens.of(pa.array([text]))) for text in texts]
    batched = tagger.marginals(Tokens.of(pa.array(["", *texts, ""])))
    assert batched == pytest.approx(np.concatenate(unbatched))


def test_tagger_learns_context_dependent_toxicity():
    tokens = Tokens.of(pa.array(["you utter turnip", "a boiled turnip"]))
    tags = np.array([0, 1, 1, 0, 0, 0], bool)
    tagger = CrfTagger.fit([TrainingBatch.of(tokens, tags)], steps=100)
    assert tagger.marginals(tokens) == pytest.approx(tags.astype(float), abs=0.1)


def test_duplicate_toxic_texts_do_not_make_all_their_words_toxic():
    rare_text = " ".join(words(40, "rare"))
    texts = [make_text_with_insults(3 * (n < 30), n) for n in range(130)] + [
        f"{rare_text} zorblax"
    ] * 60
    tokens = Tokens.of(pa.array(texts))
    tags = tags_from_labels(tokens, np.array([not 30 <= n < 130 for n in range(190)]))
    tagged_words = set(tokens.words.distinct.take(tokens.words.codes[tags]).to_pylist())
    assert tagged_words >= set(INSULTS) and len(tagged_words) <= len(INSULTS) + 3


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_text_with_insults(3 * (doc_id % 5 == 0), doc_id) for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    labels += [(200, 0), (201, 0), (202, None), (None, 1), (0, 1), (999, 1)]
    return train_toxicity_model(
        make_documents(spark, texts + EDGE_CASE_TEXTS),
        frame(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_texts_and_locates_toxic_spans(spark, model):
    toxic_texts = [
        *(make_text_with_insults(3, seed) for seed in range(1000, 1020)),
        make_text_with_insults(600, 0, length=40_000),
        f"🙂 é {make_text_with_insults(0, 1)} “GRÜMPF”, {make_text_with_insults(0, 2)} Zorblax zorblax!",
    ]
    clean_texts = [make_text_with_insults(0, seed) for seed in range(1020, 1040)]
    clean_texts += [make_text_with_insults(0, 0, length=40_000), *EDGE_CASE_TEXTS]
    docs_df = with_clashing_columns(
        make_documents(spark, toxic_texts + clean_texts, [(None, clean_texts[0])] * 2)
    )
    rows = score_toxicity(docs_df, model).collect()
    spans_by_text = {
        row.text: [row.text[span.start : span.end] for span in row.spans]
        for row in rows
    }
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == (row.text in toxic_texts)
        for row in rows
    )
    assert spans_by_text[toxic_texts[-1]] == ["GRÜMPF", "Zorblax zorblax"]
    assert len(" ".join(spans_by_text[toxic_texts[-2]]).split()) == 600
    assert not any(spans_by_text[text] for text in clean_texts)

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_clashing_columns_kept(rows + filtered_df.collect())
    assert collect_sorted_rows(filtered_df, "text") == collect_sorted_rows(
        make_documents(spark, clean_texts + clean_texts[:1] * 2), "text"
    )


def test_annotated_spans_are_used_as_token_labels(spark):
    texts = [
        f"é {make_text_with_insults(0, n, 5)} {('a boiled', 'you utter')[n % 2]} turnip"
        for n in range(40)
    ]
    labels = [
        (n, n % 2, [{"start": len(text) - 12, "end": len(text)}] if n % 2 else None)
        for n, text in enumerate(texts)
    ]
    labels_df = frame(
        spark, labels, f"{LABELS_SCHEMA}, spans ARRAY<STRUCT<start INT, end INT>>"
    )
    model = train_toxicity_model(
        make_documents(spark, texts), labels_df, max_documents=30
    )
    scored_df = score_toxicity(
        make_documents(spark, ["so you utter turnip", "a boiled turnip"]), model
    )
    assert collect_sorted_rows(scored_df, "doc_id", "spans.start", "spans.end") == [
        (0, [7], [19]),
        (1, [], []),
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs_df = make_documents(
        spark, [make_text_with_insults(3, 0), make_text_with_insults(0, 1), None]
    )
    assert (
        drop_toxic(
            docs_df, train_toxicity_model(docs_df, frame(spark, labels, LABELS_SCHEMA))
        ).count()
        == 3
    )
