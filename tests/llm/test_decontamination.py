"""Test benchmark decontamination against a brute-force n-gram search."""

import re

from streamlens.llm import decontamination, frames
from streamlens.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_clashing_columns_kept,
    make_documents,
    with_clashing_columns,
    words,
)
from tests.support import frame, group_by_key, sort_rows, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = words(300, "question")
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:16])),
    (9, "Été à Paris?"),
    (3, "ΟΔΥΣΣΕΥΣ"),
    (4, "la " * 12),
    (None, "no id"),
    *enumerate([None, "", "?!"], 20),
]


def brute_force(texts):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = group_by_key(
        (tokens[start : start + 10], item_id)
        for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in ITEMS)
        for start in range(max(len(tokens) - 9, 1))
    )
    for doc_id, tokens in enumerate(map(tokenize, texts)):
        matched, item_ids = set(), set()
        for start in range(len(tokens)):
            for end in range(start + 1, min(start + 10, len(tokens)) + 1):
                if tokens[start:end] in ngram_index:
                    matched.update(range(start, end))
                    item_ids.update(ngram_index[tokens[start:end]])
        starts = sorted(pos for pos in matched if pos - 1 not in matched)
        ends = sorted(pos + 1 for pos in matched if pos + 1 not in matched)
        yield doc_id, len(tokens), len(matched), list(zip(starts, ends)), sorted(
            item_ids - {None}
        ), bool(matched)


def corpus():
    filler = words(20_000, "filler")
    return [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(filler[:n] + QUESTION[3:18] + filler[:3])
            for n in (0, 246, 250, 256, 20_000)
        ),
        " ".join(QUESTION[:9]),
        "_,".join(QUESTION[250:262] + ["gap"] + QUESTION[-10:]).upper(),
        "la " * 700,
        "Été à PARIS, été à paris; no-id. Été à",
        "οδυσσευς",
    ]


def test_find_contamination_matches_brute_force(spark):
    result_df = find_contamination(
        make_documents(spark, corpus()), frame(spark, ITEMS * 2, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == list(brute_force(corpus()))


def test_benchmark_above_broadcast_limit_matches_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 120)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    result_df = find_contamination(
        make_documents(spark, corpus()), frame(spark, ITEMS, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == list(brute_force(corpus()))


def test_removes_documents_or_spans_with_duplicate_and_null_ids(spark):
    rows = [(1, "Clean.")] * 2 + [
        (1, "- So: no id! Then (no ID)"),
        (None, "No id."),
        (2, None),
    ]
    docs_df = with_clashing_columns(make_documents(spark, [], rows))
    benchmark_df = frame(spark, ITEMS, BENCHMARK_SCHEMA)
    clean_rows = drop_contaminated(docs_df, benchmark_df).collect()
    redacted_rows = remove_contaminated_spans(docs_df, benchmark_df).collect()
    assert_clashing_columns_kept(clean_rows + redacted_rows)
    assert sort_rows(row[:2] for row in clean_rows) == [
        (1, "Clean."),
        (1, "Clean."),
        (2, None),
    ]
    assert sort_rows(row[:2] for row in redacted_rows) == [
        (1, "- So: Then ("),
        (1, "Clean."),
        (1, "Clean."),
        (2, None),
        (None, ""),
    ]


def test_empty_benchmark_matches_nothing(spark):
    result_df = find_contamination(
        make_documents(spark, ["two words"]), frame(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [(0, 2, 0, [], [], False)]
