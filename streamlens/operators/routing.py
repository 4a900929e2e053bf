"""Partitioning strategies for outgoing messages.

``assign`` chooses only the partition, which is enough for a broker that assigns offsets on
arrival. ``place`` also sets the position within the partition. ``sent`` is the number of messages
already sent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from streamlens.operators.ordered import number_rows


@dataclass(frozen=True)
class RoundRobin:
    """Distribute messages round-robin across partitions, sorted by the ``order`` columns.

    No shuffle is needed if ``order`` is empty.
    """

    partitions: int = 3
    order: Sequence[str] = ()

    def assign(self, messages: DataFrame, sent: int = 0) -> DataFrame:
        """Add ``to_partition``, with each task distributing its messages independently."""
        counter = monotonically_increasing_id() + F.hash(spark_partition_id()) + sent
        return messages.withColumn("to_partition", pmod(counter, lit(self.partitions)))

    def place(self, messages: DataFrame, sent: int = 0) -> DataFrame:
        """Add ``to_partition`` and ``to_position``; partition sizes differ by at most one."""
        destination_cols = {
            "to_partition": (col("_turn") + sent) % self.partitions,
            "to_position": expr(f"_turn DIV {self.partitions}"),
        }
        numbered = number_rows(messages, "_turn", order=self.order)
        return numbered.withColumns(destination_cols).drop("_turn")


@dataclass(frozen=True)
class ByKey:
    """Hash-partition messages by ``msg_key``, sorted by the ``order`` columns.

    Messages with a null key are spread across all partitions to avoid a hot partition.
    """

    partitions: int = 3
    order: Sequence[str] = ()

    def assign(self, messages: DataFrame, sent: int = 0) -> DataFrame:
        """Add ``to_partition``."""
        fallback_hash = xxhash64("msg_value", lit(sent), *self.order)
        routing_hash = when(isnull("msg_key"), fallback_hash).otherwise(
            xxhash64("msg_key")
        )
        return messages.withColumn(
            "to_partition", pmod(routing_hash, lit(self.partitions))
        )

    def place(self, messages: DataFrame, sent: int = 0) -> DataFrame:
        """Add ``to_partition`` and ``to_position``, the per-partition index within this batch."""
        return number_rows(
            self.assign(messages, sent), "to_position", ["to_partition"], self.order
        )


@dataclass(frozen=True)
class SamePartition(ByKey):
    """Keep each message in its source ``partition_id``, sorted by the ``order`` columns."""

    def assign(self, messages: DataFrame, sent: int = 0) -> DataFrame:
        return messages.withColumn("to_partition", col("partition_id"))


Routing = RoundRobin | ByKey
