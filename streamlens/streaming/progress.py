"""Log the offsets that a job has consumed, for use in consumer reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from streamlens.schemas import PARTITION
from streamlens.sinks.base import Batch, BatchWriter, Layout, Store

POSITION = (*PARTITION, "msg_offset")
PROGRESS_SCHEMA = (
    "consumer STRING, topic STRING, partition_id BIGINT, batch_id BIGINT, start_offset BIGINT, "
    "end_offset BIGINT, rows_read BIGINT, committed_at TIMESTAMP"
)


def progress_writer(store: Store, consumer: str) -> BatchWriter:
    """Return a writer that appends each partition's offset range for a batch.

    The writer expects the ``POSITION`` columns of the batch's messages. ``end_offset`` is the next
    offset to read, and ``rows_read`` includes duplicates.
    """
    writer = store.open(Layout(StructType.fromDDL(PROGRESS_SCHEMA), row_id=PARTITION))

    def write_progress(offsets_df: DataFrame, batch: Batch) -> bool | None:
        offset_ranges = offsets_df.groupBy(*PARTITION).agg(
            F.min("msg_offset").alias("start_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
            count("*").alias("rows_read"),
        )
        metadata_cols = {
            "consumer": lit(consumer),
            "batch_id": lit(batch.number).cast("long"),
            "committed_at": lit(datetime.now(timezone.utc)),
        }
        return writer(offset_ranges.withColumns(metadata_cols), batch)

    return write_progress
