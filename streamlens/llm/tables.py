"""Readers for corpus tables, each a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout split used to evaluate accuracy."""
    return crc32(col(id_column).cast("string")) % _FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", "toxic")
    )
