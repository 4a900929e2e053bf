"""Start, await and stop the streaming queries that make up a job."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamlens.session import session_settings, missing_defaults
from streamlens.sinks.base import Batch, BatchWriter, Layout, Store
from streamlens.sources.topics import Feed
from streamlens.storage import Location, cached
from streamlens.streaming.progress import POSITION, progress_writer

_log = logging.getLogger(__name__)

# A trigger is a Spark interval string, or AVAILABLE_NOW to process all available data and stop.
EVERY_5_SECONDS = "5 seconds"
AS_SOON_AS_POSSIBLE = "0 seconds"
AVAILABLE_NOW = "until-drained"

# Applied to a job's queries unless already set on the session.
STREAM_DEFAULTS = {
    # Keep state off-heap and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle to reduce skew from high-volume users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A batch is cached for only a few writes, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
# On a mounted filesystem, Spark's default checkpoint file manager shells out for every rename.
_MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


# Side output predicate: (row struct, batch watermark) -> whether to include the row.
Selector = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class _Output:
    rows: DataFrame
    writer: BatchWriter
    selector: Selector | None = None


class Job:
    """Streaming queries that share a trigger and a checkpoint directory, and run until stopped.

    A batch is committed only after its writer returns. After a crash, Spark replays the same rows
    with the same ``Batch``, and stores skip data that has already been written.

    ``settings`` are SQL configs that the job's queries require. They override the session's values.
    """

    def __init__(
        self, checkpoint: str, trigger: str, settings: Mapping[str, str] | None = None
    ) -> None:
        self.checkpoint = checkpoint
        self.trigger = trigger
        self.settings = dict(settings or {})
        self.queries: list[StreamingQuery] = []
        self._side_outputs: list[_Output] = []

    def __enter__(self) -> Job:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def follow(self, feed: Feed, name: str = "") -> DataFrame:
        """Read ``feed`` as a stream. In a job with several feeds, give each one a ``name``."""
        feed_checkpoint = f"{self.checkpoint}/{name}" if name else self.checkpoint
        messages = feed.source.stream(feed.topic, feed.start, feed_checkpoint)
        if feed.progress is not None:
            write_progress = progress_writer(feed.progress, feed.consumer)
            self.alongside(messages.select(*POSITION), write_progress)
        return messages

    def alongside(
        self, df: DataFrame, writer: BatchWriter, selector: Selector | None = None
    ) -> Job:
        """Attach a side output to the next query. Both process exactly the same micro-batches.

        Side outputs are written after the main output, in reverse order of registration.
        """
        self._side_outputs.insert(0, _Output(df, writer, selector))
        return self

    def for_each_batch(
        self, name: str, df: DataFrame, writer: BatchWriter, output_mode: str = "append"
    ) -> Job:
        """Start a query that passes each micro-batch of ``df`` to ``writer``."""
        if self._side_outputs:
            outputs, self._side_outputs = [_Output(df, writer), *self._side_outputs], []
            df, writer = self._combined(name, outputs)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            sc = batch_df.sparkSession.sparkContext
            batch = Batch(sc.getLocalProperty("sql.streaming.queryId"), batch_id)
            start_time = time.monotonic()
            if writer(batch_df, batch) is False:
                _log.info("%s: batch %d was stored before the restart", name, batch_id)
                # State only advances when the batch is computed, even if the write is skipped.
                batch_df.write.save(format="noop", mode="append")
            _log.info(
                "%s: batch %d took %.1f s",
                name,
                batch_id,
                time.monotonic() - start_time,
            )

        stream_writer = df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        return self._start(name, df.sparkSession, stream_writer)

    def append(self, name: str, df: DataFrame, store: Store) -> Job:
        """Append each row to ``store`` exactly once."""
        with self._stopped_on_error():
            return self.for_each_batch(name, df, store.open(Layout(df.schema)))

    def upsert(
        self, name: str, df: DataFrame, store: Store, keys: Sequence[str]
    ) -> Job:
        """Upsert the aggregate ``df`` into ``store``, writing only the keys that changed."""
        with self._stopped_on_error():
            return self.for_each_batch(
                name, df, store.open(Layout(df.schema, keys)), "update"
            )

    def append_files(
        self,
        name: str,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str],
        file_format: str = "parquet",
    ) -> Job:
        """Append each row exactly once to a lake table partitioned by ``partition_by``."""
        if self._side_outputs:
            raise ValueError(
                "a job that writes a lake cannot log its progress or set rows aside"
            )
        stream_writer = df.writeStream.format(file_format).partitionBy(*partition_by)
        return self._start(name, df.sparkSession, stream_writer.option("path", path))

    def followed_by(self, start_downstream: Callable[[], Job]) -> Job:
        """Chain a job that reads this job's output, so both are awaited and stopped together."""
        if self.trigger == AVAILABLE_NOW:
            self.await_termination()
        with self._stopped_on_error():
            self.queries += start_downstream().queries
        return self

    def process_available(self) -> None:
        """Block until all currently available data has been processed."""
        for query in self.queries:
            # The first call can return early if a trigger polled just before new data arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def await_termination(self) -> None:
        """Block until all queries terminate. If one fails, stop the rest and raise its error."""
        with self:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _combined(
        self, name: str, outputs: Sequence[_Output]
    ) -> tuple[DataFrame, BatchWriter]:
        """Return a union stream with one struct column per output, and a writer that splits it."""
        outputs_by_col = {f"part_{i}": output for i, output in enumerate(outputs)}
        streams = (
            output.rows.select(struct("*").alias(col_name))
            for col_name, output in outputs_by_col.items()
        )
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )

        def write_outputs(batch_df: DataFrame, batch: Batch) -> None:
            for col_name, output in outputs_by_col.items():
                if output.selector:
                    watermark = self._watermark(batch_df.sparkSession, name, batch)
                    batch_df = batch_df.filter(
                        isnull(col_name) | output.selector(col(col_name), watermark)
                    )
            with cached(batch_df):
                results = [
                    output.writer(
                        batch_df.filter(isnotnull(col_name)).select(f"{col_name}.*"),
                        batch,
                    )
                    for col_name, output in outputs_by_col.items()
                ]
                if results[0] is False:
                    batch_df.count()

        return combined_df, write_outputs

    def _watermark(self, spark: SparkSession, name: str, batch: Batch) -> Column:
        """Return the previous batch's watermark, which Spark uses to drop late rows in ``batch``.

        It is read from the checkpoint because progress reports do not survive a restart.
        """
        if batch.number == 0:
            return timestamp_millis(lit(0))
        offset_entry = Location(
            spark, f"{self.checkpoint}/{name}/offsets/{batch.number - 1}"
        ).read_text()
        return timestamp_millis(
            lit(json.loads(offset_entry.splitlines()[1])["batchWatermarkMs"])
        )

    def _start(
        self, name: str, spark: SparkSession, stream_writer: DataStreamWriter
    ) -> Job:
        if self.trigger == AVAILABLE_NOW:
            stream_writer = stream_writer.trigger(availableNow=True)
        else:
            stream_writer = stream_writer.trigger(processingTime=self.trigger)
        defaults = dict(STREAM_DEFAULTS)
        if Location(spark, self.checkpoint).is_mounted():
            defaults |= _MOUNTED_CHECKPOINT_DEFAULTS
        settings = missing_defaults(spark, defaults) | self.settings
        with self._stopped_on_error(), session_settings(spark, settings):
            self.queries.append(
                stream_writer.start(checkpointLocation=f"{self.checkpoint}/{name}")
            )
        return self

    @contextmanager
    def _stopped_on_error(self) -> Iterator[None]:
        """Stop the queries that are already running if another one fails to start."""
        try:
            yield
        except Exception:
            self.stop()
            raise
