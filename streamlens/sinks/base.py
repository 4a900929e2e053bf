"""Common store interface that lets a job write to any sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from streamlens.operators.ranking import latest_per_key


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a write. Retries reuse the same key so stores can detect them.

    For a stream, ``writer`` is the query ID that Spark stores in the checkpoint. A job that writes
    to an existing store from a new checkpoint is therefore never mistaken for a retry.
    """

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Layout:
    """A store's schema and write semantics.

    Rows are appended if ``keys`` is empty and upserted otherwise. An upsert never replaces a stored
    row with a greater ``version``. A batch may contain duplicate keys only if ``version`` is set.
    ``row_id`` identifies appended rows within a batch, for stores that cannot commit atomically.
    File-based stores partition by the ``partition_by`` columns to allow partition pruning.
    """

    schema: StructType
    keys: Sequence[str] = ()
    version: Sequence[str] = ()
    row_id: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def one_per_key(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        return latest_per_key(df, self.keys, self.version) if self.version else df


# Writes one batch. Returns False if the batch was already stored and its rows were not read.
BatchWriter = Callable[[DataFrame, Batch], bool | None]


class Store(Protocol):
    """A table that accepts writes in batches."""

    def open(self, layout: Layout) -> BatchWriter:
        """Create the store if it does not exist and return its batch writer."""

    def read(self) -> DataFrame:
        """Return the store's current rows."""


def write_batch(
    store: Store, df: DataFrame, batch: Batch, keys: Sequence[str] = ()
) -> None:
    """Append ``df`` to ``store``, or upsert it if ``keys`` are given."""
    store.open(Layout(df.schema, keys))(df, batch)
