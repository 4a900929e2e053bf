"""Lookup joins that handle skewed join keys.

Adaptive query execution splits a skewed join only when both sides come straight from a shuffle.
That excludes the common case of rows joined to an aggregate. The joins here do not depend on it:
they broadcast the lookup table if it is small enough, and otherwise salt each hot key across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from streamlens.storage import materialize

JoinType = Literal["inner", "left", "left_semi"]

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_PIECE = 250_000
# Limits the broadcast list of hot keys to about 2 MB. Other keys are joined without salting.
_MAX_HOT_KEYS = 100_000
_SAMPLED_ROWS_PER_SALT = 100

SALT = "_piece"


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on the files and columns read."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(summary: DataFrame) -> DataFrame:
    """Return ``summary``, materialized if its estimated size is too large to broadcast.

    Spark assumes an aggregate is as large as its input until it has actual file sizes to use.
    """
    return summary if fits_broadcast(summary) else materialize(summary)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Run a skew-aware ``rows.join(table, keys, how)``, for a ``table`` with few rows per key."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), [*keys], how)
    hot_keys = None if fits_broadcast(rows) else HotKeys.find(rows, keys)
    if hot_keys is None:
        return rows.join(table, [*keys], how)
    # Salt by partition id. Unlike a hash this also separates exact duplicates, and unlike a
    # random number it is the same when the task is retried.
    salted = hot_keys.split(rows, spark_partition_id())
    return salted.join(hot_keys.repeat(table), [*keys, SALT], how).drop(SALT)


@dataclass(frozen=True)
class HotKeys:
    """Values of ``keys`` with too many rows for one task, and their salt counts in ``pieces``.

    Salt the rows with :meth:`split` and replicate the lookup table with :meth:`repeat`, then join
    them on ``keys`` and ``SALT``.
    """

    keys: Sequence[str]
    pieces: DataFrame

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Detect hot keys, if any, in a sample of ``rows``. Sampling never affects join results."""
        fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_PIECE)
        num_salts = ceil(count("*") / (fraction * ROWS_PER_PIECE)).cast("int")
        salt_counts = materialize(
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(_digest(keys))
            .agg(num_salts.alias("_pieces"))
            .filter(col("_pieces") > 1)
            .orderBy(desc("_pieces"))
            .limit(_MAX_HOT_KEYS)
        )
        return None if salt_counts.isEmpty() else cls(keys, salt_counts)

    def split(self, rows: DataFrame, salt_source: Column) -> DataFrame:
        """Salt each row with the integer ``salt_source`` modulo its key's salt count."""
        return self._with_piece(rows, pmod(salt_source, _salt_count()).cast("int"))

    def repeat(self, table: DataFrame) -> DataFrame:
        """Replicate each row once for every salt value of its key."""
        return self._with_piece(table, explode(sequence(lit(0), _salt_count() - 1)))

    def _with_piece(self, rows: DataFrame, salt: Column) -> DataFrame:
        with_digest = rows.select("*", _digest(self.keys))
        with_salt_counts = with_digest.join(broadcast(self.pieces), "_digest", "left")
        return with_salt_counts.select(*rows.columns, salt.alias(SALT))


def _salt_count() -> Column:
    return coalesce("_pieces", lit(1))


def _digest(keys: Sequence[str]) -> Column:
    """Hash the join keys as strings, so both sides match even if their integer types differ."""
    return xxhash64(*(col(key).cast("string") for key in keys)).alias("_digest")
