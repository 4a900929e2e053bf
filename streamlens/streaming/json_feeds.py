"""Load and count arbitrary JSON feeds using a caller-supplied schema and SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.functions import count

from streamlens.operators.payloads import parse_json_records
from streamlens.schemas import RECORD_ORDER
from streamlens.sinks.base import Layout, Store
from streamlens.sources.topics import Feed
from streamlens.streaming.job import EVERY_5_SECONDS, Job


def start_json_table(
    feed: Feed,
    schema: str,
    columns: Sequence[str],
    table: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    explode: str | None = None,
    where: str = "true",
    keys: Sequence[str] = (),
) -> Job:
    """Flatten JSON payloads with the given schema into a table.

    ``schema`` is a DDL string. ``columns`` and ``where`` are SQL expressions over its fields, or
    over each ``record`` of the array at the path ``explode``. Rows are appended by default. With
    ``keys``, the latest row per key is upserted. Every row also identifies its source message.
    """
    job = Job(checkpoint, trigger)
    records = parse_json_records(job.follow(feed), schema, explode).filter(where)
    selected_cols = records.selectExpr(*columns).columns
    output_df = records.selectExpr(
        *columns, *(name for name in RECORD_ORDER if name not in selected_cols)
    )
    layout = Layout(output_df.schema, keys, version=RECORD_ORDER if keys else ())
    return job.for_each_batch("rows", output_df, table.open(layout))


def start_json_counts(
    feed: Feed,
    schema: str,
    by: Sequence[str],
    counts: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    explode: str | None = None,
    where: str = "true",
) -> Job:
    """Maintain running counts of JSON payloads with the given schema.

    ``schema`` is a DDL string. ``by`` and ``where`` are SQL expressions over its fields, or
    over each ``record`` of the array at the path ``explode``. The count column is ``records``.
    """
    job = Job(checkpoint, trigger)
    keys_df = (
        parse_json_records(job.follow(feed), schema, explode)
        .filter(where)
        .selectExpr(*by)
    )
    counts_df = keys_df.groupBy(*keys_df.columns).agg(count("*").alias("records"))
    return job.upsert("counts", counts_df, counts, keys_df.columns)
