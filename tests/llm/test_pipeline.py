"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from streamlens.llm.plans import ENCODING_VOCABULARY
from streamlens.llm.tokenizer_files import tokenizer_path
from streamlens.storage import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_kept,
    random_prose,
    with_clashing_columns,
    write_table,
)
from tests.support import frame

DOCUMENT_METADATA_SCHEMA = (
    f"{DOCUMENT_SCHEMA}, lang STRING, source STRING, n_chars BIGINT"
)


def make_toxic_text(seed: int) -> str:
    tokens = random_prose(60, seed).split() + ["zorblax"] * 4
    return " ".join(random.Random(seed).sample(tokens, len(tokens)))


def write_auxiliary_tables(directory, labels, benchmark_items):
    write_table(directory, "labels", labels, "doc_id BIGINT, toxic INT")
    write_table(directory, "benchmark", benchmark_items, "item_id BIGINT, text STRING")


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    passage = random_prose(60, "passage")
    question = random_prose(20, "question")
    texts = {
        n: make_toxic_text(n) if n < 20 else random_prose(200, n) for n in range(60)
    }
    texts |= {
        100: make_toxic_text(100),
        101: texts[30] + " And more.",
        102: f"{random_prose(80, 102)}\n{passage}",
        103: f"{passage}\n{random_prose(80, 103)}",
        104: f"{random_prose(80, 104)} {question}",
        105: None,
        106: "",
        107: random_prose(30_000, "long"),
        None: random_prose(30, "no id"),
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    write_auxiliary_tables(
        tmp_path, [(n, int(n < 20)) for n in range(60)], [(1, question)]
    )

    docs_df = with_clashing_columns(
        frame(spark, rows + [rows[40]], DOCUMENT_METADATA_SCHEMA)
    )
    input_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    removed_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        output_rows = docs_df.collect()
        removed_ids_by_stage[name] = remaining_ids - {row.doc_id for row in output_rows}
        remaining_ids -= removed_ids_by_stage[name]

    assert list(removed_ids_by_stage.values()) == [
        {*range(20), 100},
        {101},
        set(),
        {104},
        set(),
    ]
    assert len(output_rows) == len(remaining_ids)
    assert_clashing_columns_kept(output_rows)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(ENCODING_VOCABULARY))
    for row in output_rows:
        assert row.text == (
            random_prose(80, 103) if row.doc_id == 103 else texts[row.doc_id]
        )
        assert row.n_chars == len(row.text or "")
        assert row.token_ids == reference_tokenizer.encode(row.text or "").ids


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_table(tmp_path, "documents", [], DOCUMENT_METADATA_SCHEMA)
    write_auxiliary_tables(tmp_path, [], [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns[-3:] == [
        "token_ids",
        "n_tokens",
        "decoded",
    ]
