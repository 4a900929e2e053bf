"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    max_by,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from streamlens.operators.lookups import estimated_bytes
from streamlens.storage import materialize

# Broadcast lookup tables up to this materialized size to avoid shuffling the document text.
MAX_BROADCAST_BYTES = 16 << 20

_MIN_BYTES_PER_TASK = 256 << 10
_FULL_TASK_BYTES = 16 << 20


def sanitize_text(column: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(id_column: str, text: str) -> Column:
    """Build a join key from the id and text hash to distinguish rows with null or duplicate ids."""
    return F.struct(col(id_column).alias("id"), xxhash64(text).alias("digest"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array functions reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Convert nested lists and dicts to a single literal column."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` without the Python worker ``createDataFrame`` needs."""
    struct = DataType.fromDDL(schema)
    records = [dict(zip(struct.fieldNames(), row)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, ArrayType(struct)))
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition input read from a few small files to use idle cores; otherwise do nothing."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    if size_bytes >= parallelism * _FULL_TASK_BYTES:
        return rows
    num_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if 0 < len(rows.inputFiles()) < num_partitions
        else rows
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``rows``."""
    return (
        unique_column_name(rows, f"{name}_")
        if name in map(str.lower, rows.columns)
        else name
    )


def with_lookup_columns(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to ``rows`` from a materialized ``lookup`` table with one row per ``key``.

    ``build_columns`` receives the matching lookup row as a struct, or null if there is no match.
    """
    joined, struct_column = _join_lookup(rows, key, lookup, "left")
    return joined.withColumns(dict(build_columns(col(struct_column)))).drop(
        struct_column
    )


def anti_join(rows: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Return the ``rows`` whose ``key`` is not in the materialized ``lookup`` table."""
    return _join_lookup(rows, key, lookup.select("key"), "left_anti")[0]


def semi_join(rows: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Return the ``rows`` whose ``key`` is in the materialized ``lookup`` table."""
    return _join_lookup(rows, key, lookup.select("key"), "left_semi")[0]


def _join_lookup(
    rows: DataFrame, key: Column, lookup: DataFrame, how: str
) -> tuple[DataFrame, str]:
    struct_column = unique_column_name(rows, "finding")
    packed = lookup.select(F.struct("*").alias(struct_column))
    # Both strategies build a hash table from the lookup side, which avoids sorting the wide rows.
    can_broadcast = estimated_bytes(lookup) <= MAX_BROADCAST_BYTES
    build_side = packed.hint("broadcast" if can_broadcast else "shuffle_hash")
    return rows.join(build_side, key == col(struct_column)["key"], how), struct_column


def deduplicate_by_id(rows: DataFrame, id_column: str, priority: Column) -> DataFrame:
    """Keep one row with the highest ``priority`` per id. All rows with null ids are retained."""
    key = col(id_column)
    counts = rows.filter(key.isNotNull()).groupBy(key.alias("key")).count()
    duplicate_keys = materialize(counts.filter("count > 1").select("key"))
    if duplicate_keys.isEmpty():
        return rows
    duplicate_rows = semi_join(rows, key, duplicate_keys)
    packed = duplicate_rows.select(key, F.struct("*"), F.struct(priority)).toDF(
        "key", "row", "rank"
    )
    deduplicated = (
        packed.groupBy("key").agg(max_by("row", "rank").alias("row")).select("row.*")
    )
    return anti_join(rows, key, duplicate_keys).union(deduplicated)


def find_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return the lowest threshold for which at most ``limit`` rows have ``count >= threshold``.

    Uses a histogram of the counts, so the most frequent rows can be selected without sorting them.
    """
    histogram = counts.groupBy(col("count").alias("level")).count()
    cumulative_rows = 0
    for count, num_rows in histogram.orderBy(desc("level")).limit(limit + 1).collect():
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return count + 1
    return 1
