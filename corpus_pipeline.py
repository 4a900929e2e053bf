"""Clean and tokenize raw documents for model training.

Each stage consumes the previous stage's output. Intermediate results are written as Parquet to the
session's shared directory and read back, so executor loss recomputes at most part of one stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from streamlens.llm import bpe
from streamlens.llm.decontamination import drop_contaminated
from streamlens.llm.minhash import drop_near_duplicates
from streamlens.llm.plans import ENCODING_VOCABULARY
from streamlens.llm.sentence_spans import trim_repeated_spans
from streamlens.llm.tables import read_table, read_training_labels
from streamlens.llm.tokenizer_files import tokenizer_path
from streamlens.llm.toxicity import drop_toxic, train_toxicity_model
from streamlens.session import build_session
from streamlens.storage import create_scratch_dir, short_lived_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the lowest id.

    Documents with a null id or blank text are kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, recompute ``n_chars`` and drop documents left empty."""
    return trim_repeated_spans(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table. Blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded``. Null and empty texts yield no tokens."""
    return bpe.round_trip(docs, tokenizer_path(ENCODING_VOCABULARY))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Each stage's temporary tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark)
    for name, stage in STAGES:
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet((scratch_dir / name).path)
        docs = spark.read.parquet((scratch_dir / name).path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as .parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
