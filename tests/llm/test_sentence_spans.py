"""Tests for span deduplication against an in-memory brute-force implementation."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from streamlens.llm.sentence_spans import remove_repeated_spans, trim_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents,
    random_prose,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted_rows

SENTENCE_END_PATTERN = re.compile(
    """(?:[.!?]["')\\]]?[ \\t]|[\\n-\\r]|。|！|？|\\A)\\s*""".encode()
)


def brute_force_spans(texts, min_bytes):
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        boundaries = sorted(
            {match.end() for match in SENTENCE_END_PATTERN.finditer(data)} | {len(data)}
        )
        duplicate_mask = bytearray(len(data))
        for n_sentences in (3, 1, 2):
            for start, end in zip(boundaries, boundaries[n_sentences:]):
                if (
                    n_sentences == 3
                    or min_bytes is not None
                    and end - start >= min_bytes
                ):
                    span = b"".join(data[start:end].lower().split())
                    if span in seen:
                        duplicate_mask[start:end] = b"x" * (end - start)
                    seen.add(span)
        removed_spans = [
            run.span()
            for run in re.finditer(b"x{%d,}" % (min_bytes or 1), duplicate_mask)
        ]
        for start, end in reversed(removed_spans):
            data = data[:start] + data[end:]
        results.append((data.decode() if removed_spans else text, removed_spans))
    return results


def make_corpus():
    rng = random.Random(0)
    shared_passages = [
        *(random_prose(60, seed) for seed in range(3)),
        random_prose(60, "one sentence", per_sentence=60),
        "Yes. No. Maybe.",
        '他说。她说！是吗？"Quite so." (Indeed!) Déjà vu.',
    ]
    mixed_texts = (
        rng.choice([" ", "\n", "  \r\n"]).join(
            (
                rng.choice(shared_passages)
                if rng.random() < 0.5
                else random_prose(25, (doc_id, part))
            )
            for part in range(4)
        )
        for doc_id in range(60)
    )
    return [
        *mixed_texts,
        *EDGE_CASE_TEXTS * 2,
        shared_passages[0].upper(),
        "Again. " * 500,
        random_prose(20_000, 0) * 2,
    ]


@pytest.mark.parametrize("min_bytes", [None, 180])
def test_removed_spans_match_brute_force(spark, either_size, min_bytes):
    cleaned_df = remove_repeated_spans(
        make_documents(spark, make_corpus()), min_bytes=min_bytes
    )
    rows = cleaned_df.orderBy("doc_id").collect()
    assert [(row.text, row.removed) for row in rows] == brute_force_spans(
        make_corpus(), min_bytes
    )
    for row in rows:
        assert row.n_bytes_removed == sum(end - start for start, end in row.removed)
        assert row.has_repeats == bool(row.removed)


def test_keeps_first_occurrence_and_short_repeated_phrases(spark):
    passage = random_prose(60, "passage")
    short_phrase = "Yes. No. Maybe."
    texts = [
        f"First. {passage}\n{short_phrase}",
        f"{short_phrase} Second one.\n{passage} The end.",
    ]
    cleaned_df = remove_repeated_spans(make_documents(spark, texts))
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, f"{short_phrase} Second one.\nThe end."),
    ]


def test_trim_preserves_schema_and_drops_only_emptied_documents(spark):
    passage = random_prose(60, "passage")
    docs_df = make_documents(
        spark, [passage, f" {passage}", f"Né. {passage}", "", None], [(0, passage)]
    )
    docs_df = docs_df.union(make_documents(spark, [], [(None, passage)])).withColumn(
        "size", lit(-1)
    )
    trimmed_df = trim_repeated_spans(
        with_clashing_columns(docs_df), length_column="size"
    )
    rows = trimmed_df.collect()
    assert trimmed_df.dtypes == with_clashing_columns(docs_df).dtypes
    assert_clashing_columns_kept(rows)
    assert sort_rows(row[:3] for row in rows) == [
        (0, passage, -1),
        (2, "Né. ", 4),
        (3, "", -1),
        (4, None, -1),
        (None, passage, -1),
    ]
