"""Text logs with one payload per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into one ``line_text`` row per line.

    Sort by ``file``, ``block`` and ``place`` to restore the original line order.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from files arriving under ``path`` as ``file`` and ``line_text`` columns."""
    # By default Spark skips a file that is moved in more than a week after it was written.
    lines = spark.readStream.option("maxFileAge", "36500d").text(
        path, recursiveFileLookup=True
    )
    return lines.select("_metadata.file_path", "value").toDF("file", "line_text")
