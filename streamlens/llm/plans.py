"""Run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

import hashlib
import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    col,
    sha2,
    size,
    sort_array,
)

from streamlens.llm import bpe
from streamlens.llm.arrays import from_lists
from streamlens.llm.decontamination import find_contamination
from streamlens.llm.embedding_dedup import find_similar_vectors
from streamlens.llm.frames import create_literal_df
from streamlens.llm.licenses import scan_licenses
from streamlens.llm.minhash import find_near_duplicates
from streamlens.llm.pseudo_likelihood import score_documents, train_masked_model
from streamlens.llm.sentence_spans import remove_repeated_spans
from streamlens.llm.tables import is_held_out, read_table, read_training_labels
from streamlens.llm.token_counts import count_tokens
from streamlens.llm.tokenizer_files import tokenizer_path
from streamlens.llm.toxicity import score_toxicity, train_toxicity_model
from streamlens.llm.url_filters import ALLOW, BLOCK, apply_url_rules

ENCODING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
URL_RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for comparing runs.

    ``ids_sha256`` hashes the token ids as little-endian unsigned 32-bit integers, and
    ``decoded_sha256`` hashes the decoded text as UTF-8.
    """
    vocabulary_path = tokenizer_path(ENCODING_VOCABULARY)
    return bpe.round_trip(_read_documents(spark, data_dir), vocabulary_path).select(
        "doc_id",
        "n_tokens",
        _ids_digest("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents, then use it to score each one."""
    docs = _read_documents(spark, data_dir)
    return score_documents(docs, train_masked_model(docs))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, at cosine similarity 0.93."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items matched.

    ``items_sha256`` hashes the matched item ids, sorted as strings and joined by commas.
    """
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license, if any, and all matched licenses, comma-separated."""
    licenses = array_join(sort_array(array_distinct("matches.license")), ",").alias(
        "licenses"
    )
    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.select("doc_id", "license", "category", "dice", licenses)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document toxicity and toxic spans. Training excludes the ``held_out`` labels."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those with more than 512 tokens."""
    vocabulary_path = tokenizer_path(COUNTING_VOCABULARY)
    return count_tokens(
        _read_documents(spark, data_dir), vocabulary_path, limit=512
    ).drop("text")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``. Unmatched pages are allowed."""
    rules = create_literal_df(spark, URL_RULES, "pattern string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen passages, and the removed ranges."""
    return remove_repeated_spans(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _ids_digest(ids_column: str) -> Column:
    @arrow_udf("string")
    def ids_digest(id_lists: pa.Array) -> pa.Array:
        values, offsets = from_lists(id_lists)
        rows = (
            values[start:end].astype("<u4")
            for start, end in itertools.pairwise(offsets)
        )
        return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())

    return ids_digest(ids_column)
