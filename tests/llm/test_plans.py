"""Tests for the built-in corpus plans on stored tables."""

import hashlib
import re
import struct
import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

from streamlens.llm import plans, sql
from streamlens.llm.tokenizer_files import tokenizer_path
from tests.llm.support import DOCUMENT_SCHEMA, read_table, write_table
from tests.support import assert_same_rows, executed_plans, collect_sorted_rows

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, toxic INT",
}
SQL_STATEMENTS = {
    "embedding_duplicates": sql.EMBEDDING_DUPLICATES,
    "benchmark_contamination": sql.BENCHMARK_CONTAMINATION,
    "minhash_duplicates": sql.MINHASH_DUPLICATES,
    "page_verdicts": sql.PAGE_VERDICTS,
}
PLANS_WITHOUT_SQL = (
    "bpe_round_trip",
    "pseudo_likelihood_scores",
    "document_licenses",
    "toxicity_scores",
    "document_token_counts",
    "repeated_passages",
)


@pytest.fixture
def folder(data_root):
    return data_root / "sf0.001"


def read_document_texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_table(folder, "documents").to_pylist()
    }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_reference_sql(spark, folder, name):
    with executed_plans(spark) as physical_plans:
        result_df = getattr(plans, name)(spark, str(folder))
        rows = result_df.collect()
    assert not re.search("CartesianProduct|NestedLoopJoin", "".join(physical_plans))
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
        expected = connection.sql(SQL_STATEMENTS[name])
        assert result_df.columns == expected.columns
        assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "document_licenses", "page_verdicts"]
)
def test_plan_runs_no_python_on_executors(spark, folder, name):
    with executed_plans(spark) as physical_plans:
        getattr(plans, name)(spark, str(folder)).collect()
    assert len(physical_plans) > 1 and not re.search(
        "Python|Pandas|Arrow|RDD", "".join(physical_plans)
    )


@pytest.mark.parametrize("name", [*SQL_STATEMENTS, *PLANS_WITHOUT_SQL])
def test_empty_tables_return_empty_result(spark, tmp_path, name):
    for table, schema in SCHEMAS.items():
        write_table(tmp_path, table, [], schema)
    assert getattr(plans, name)(spark, str(tmp_path)).collect() == []


def test_bpe_digests_match_reference_tokenizer(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_path(plans.ENCODING_VOCABULARY))
    expected = []
    for doc_id, text in read_document_texts(folder).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_same_rows(plans.bpe_round_trip(spark, str(folder)).collect(), expected)


def test_token_counts_match_reference_tokenizer(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_path(plans.COUNTING_VOCABULARY))
    texts = read_document_texts(folder).items()
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    expected = [(*row, row[-1] > 512) for row in counts]
    assert_same_rows(
        plans.document_token_counts(spark, str(folder)).collect(), expected
    )


def test_toxicity_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_root, tmp_path
):
    folder = data_root / "sf0.01"
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table(folder, "labels").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    columns = "doc_id", "held_out", "score", "predicted"
    rows = collect_sorted_rows(plans.toxicity_scores(spark, str(folder)), *columns)
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, is_held_out, _, predicted in rows
        if is_held_out and doc_id in labels
    ]
    assert len(is_correct) == len(held_out_ids) and sum(is_correct) >= 0.95 * len(
        is_correct
    )

    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels.items()
    ]
    write_table(tmp_path, "labels", flipped_labels, SCHEMAS["labels"])
    write_table(
        tmp_path,
        "documents",
        reversed(read_document_texts(folder).items()),
        DOCUMENT_SCHEMA,
    )
    assert_same_rows(
        collect_sorted_rows(plans.toxicity_scores(spark, str(tmp_path)), *columns), rows
    )
