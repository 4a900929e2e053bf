"""Console sink for inspecting batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from streamlens.sinks.base import Batch, BatchWriter, Layout
from streamlens.storage import cached

_ROWS_PER_PAGE = 1000


@dataclass(frozen=True)
class ConsoleSink:
    """A store for debugging jobs that prints each batch without persisting it."""

    max_rows: int | None = None

    def open(self, layout: Layout) -> BatchWriter:
        def write(rows: DataFrame, batch: Batch) -> None:
            with cached(layout.one_per_key(rows)) as output_df:
                # Printing may stop early, so force full evaluation to update every state partition.
                output_df.count()
                print_batch(output_df, batch, self.max_rows)

        return write

    def read(self) -> DataFrame:
        raise NotImplementedError("the console cannot be read back")


def print_batch(rows: DataFrame, batch: Batch, max_rows: int | None = None) -> None:
    """Print all ``rows``, or the first ``max_rows``, without truncating values.

    Spark's built-in console sink collects the whole batch to the driver. This function fetches
    one partition at a time, or only the displayed rows if ``max_rows`` is set.
    """
    print(f"Batch {batch.number}")
    if max_rows is not None:
        rows.show(max_rows, truncate=False)
        return
    string_cols = (
        coalesce(rows[name].cast("string"), lit("NULL")) for name in rows.columns
    )
    row_iterator = rows.select(*string_cols).toLocalIterator()
    while page := list(islice(row_iterator, _ROWS_PER_PAGE)):
        print(_format_table(rows.columns, page), flush=True)


def _format_table(header: Sequence[str], rows: Sequence[Sequence[str]]) -> str:
    widths = [max(map(len, column)) for column in zip(header, *rows)]
    separator = "+" + "+".join("-" * width for width in widths) + "+"
    header_line, *body = (
        "|" + "|".join(map(str.ljust, row, widths)) + "|" for row in (header, *rows)
    )
    return "\n".join([separator, header_line, separator, *body, separator])
