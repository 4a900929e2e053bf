"""Replay captured data through a streaming job, for backfills and recovery testing.

A replay streams the capture in place, even across restarts. Only replays that deliver rows while
the job is running use a temporary copy, which is partitioned by time and deleted afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    floor,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

from streamlens.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    floor_time,
    to_micros,
    utc_date,
)
from streamlens.operators.lookups import lookup_join
from streamlens.schemas import PARTITION
from streamlens.session import (
    SHUFFLE_PARTITIONS,
    finer_splits,
    is_user_configured,
    estimate_partition_count,
    session_settings,
    missing_defaults,
)
from streamlens.sinks.base import Batch, BatchWriter, Layout, Store
from streamlens.sources.parquet import ParquetSource
from streamlens.sources.topics import Feed, Start, stream_stored_messages
from streamlens.storage import (
    Location,
    materialize,
    create_scratch_dir,
    short_lived_scratch,
)
from streamlens.streaming.job import AS_SOON_AS_POSSIBLE, AVAILABLE_NOW, Job

# Starts a job on captured data: (source, checkpoint, trigger) -> the running job.
JobStarter = Callable[[ParquetSource, str, str], Job]

_INPUT_BYTES_PER_STATE_PARTITION = 1 << 30
# Parsed messages are about 10x their size on disk, and a task may hold its whole split in memory.
_INPUT_BYTES_PER_SPLIT = 16 << 20
_BATCH_BYTES_PER_CORE = 32 << 20
_ROW_GROUP_BYTES = (1 << 20, 1 << 27)
_TURN = "turn"


@dataclass(frozen=True)
class _CapturedTopic:
    spark: SparkSession
    messages: ParquetSource

    def stream(self, topic: str, start: Start, checkpoint: str) -> DataFrame:
        return stream_stored_messages(self.messages, start, checkpoint)


def captured_feed(
    messages: ParquetSource, start: Start = "earliest", progress: Store | None = None
) -> Feed:
    """Create a ``Feed`` from captured messages."""
    return Feed(
        _CapturedTopic(messages.spark, messages), messages.path, start, progress
    )


def make_feed_starter(
    start_job: Callable[..., Job],
    *args: object,
    start: Start = "earliest",
    progress: Store | None = None,
    **options: object,
) -> JobStarter:
    """Return a ``JobStarter`` that calls ``start_job`` with a ``Feed`` and the other arguments."""

    def starter(messages: ParquetSource, checkpoint: str, trigger: str) -> Job:
        feed = captured_feed(messages, start, progress)
        return start_job(feed, *args, checkpoint=checkpoint, trigger=trigger, **options)

    return starter


@contextmanager
def sized_for(capture: ParquetSource) -> Iterator[None]:
    """Temporarily size input splits and shuffle partitions for ``capture``, unless already set."""
    spark = capture.spark
    settings = missing_defaults(
        spark, {"spark.sql.files.maxPartitionBytes": str(_INPUT_BYTES_PER_SPLIT)}
    )
    if not is_user_configured(spark, SHUFFLE_PARTITIONS):
        num_partitions = estimate_partition_count(
            spark, capture.size(), _INPUT_BYTES_PER_STATE_PARTITION
        )
        settings[SHUFFLE_PARTITIONS] = str(num_partitions)
    with session_settings(spark, settings), finer_splits(spark, per_core=2):
        yield


@dataclass(frozen=True)
class _PartialCapture(ParquetSource):
    """A capture that exposes only the first ``arrived`` of its ``periods``.

    Each period is a separate file stream over the same files, so the checkpoint tracks periods
    independently and Parquet statistics let each stream skip the other periods' data. A period
    that has not arrived yet lists no files.
    """

    periods: Sequence[Column] = ()
    arrived: int = 0

    def stream(self) -> DataFrame:
        full_source = ParquetSource(self.spark, self.path, self.schema, self.options)
        empty_source = replace(
            full_source, options={**self.options, "pathGlobFilter": "_not_arrived"}
        )
        streams = (
            (full_source if i < self.arrived else empty_source)
            .stream()
            .filter(period_filter)
            for i, period_filter in enumerate(self.periods)
        )
        return reduce(DataFrame.union, streams)

    def read(self) -> DataFrame:
        return (
            super().read().filter(reduce(Column.__or__, self.periods[: self.arrived]))
        )


def capture_snapshots(
    capture: ParquetSource, clock: str, stop_times: Sequence[datetime] = ()
) -> Iterator[ParquetSource]:
    """Yield a snapshot of the capture as of each stop time, then the full capture.

    Rows are filtered on the ``clock`` column. The default is a single stop at the mean timestamp.
    """
    cutoffs = [lit(stop_time) for stop_time in sorted(stop_times)]
    if not cutoffs:
        (mean_seconds,) = capture.read().agg(avg(unix_seconds(clock))).first()
        cutoffs = [timestamp_seconds(lit(math.ceil(mean_seconds or 0)))]
    arrival_ts = col(clock)
    middle_filters = [
        (arrival_ts >= start) & (arrival_ts < end) for start, end in pairwise(cutoffs)
    ]
    period_filters = [
        arrival_ts < cutoffs[0],
        *middle_filters,
        (arrival_ts >= cutoffs[-1]) | arrival_ts.isNull(),
    ]
    for num_arrived in range(1, len(period_filters) + 1):
        yield _PartialCapture(
            **vars(capture), periods=period_filters, arrived=num_arrived
        )


def by_day(rows: DataFrame, clock: str) -> DataFrame:
    """Add a ``turn`` column with the UTC date of ``clock`` as days since the Unix epoch."""
    return rows.withColumn(_TURN, unix_date(utc_date(clock)))


def by_offset_range(messages: DataFrame, clock: str) -> DataFrame:
    """Like :func:`by_day`, but each ``turn`` is one contiguous offset range per partition.

    To match broker delivery order, each message gets the earliest date at or above its offset.
    """
    max_offset = F.max("msg_offset").alias("last")
    daily_max_offsets = (
        by_day(messages, clock).groupBy(*PARTITION, _TURN).agg(max_offset)
    )
    partition_days = daily_max_offsets.groupBy(*PARTITION).agg(
        collect_list(struct(_TURN, "last")).alias("days")
    )
    candidate_days = F.filter("days", lambda day: day["last"] >= col("msg_offset"))
    joined_df = lookup_join(messages, materialize(partition_days), PARTITION)
    return joined_df.select(
        *messages.columns, array_min(candidate_days[_TURN]).alias(_TURN)
    )


class Arrivals:
    """A staged copy of rows, partitioned by integer ``turn`` and released to ``live`` in order."""

    def __init__(self, rows: DataFrame, folder: Location, size: int = 0) -> None:
        self._held = folder / "held"
        self._live = folder / "live"
        self.live = ParquetSource(
            folder.spark, self._live.path, rows.drop(_TURN).schema
        )
        # Row groups cannot be split across tasks, so size them to let each partition use all cores.
        min_bytes, max_bytes = _ROW_GROUP_BYTES
        target_bytes = size // (8 * folder.spark.sparkContext.defaultParallelism)
        writer = rows.write.partitionBy(_TURN)
        writer.option(
            "parquet.block.size", min(max(target_bytes, min_bytes), max_bytes)
        ).parquet(self._held.path)
        self._live.make_folder()
        self.turns = sorted(
            int(name.partition("=")[2]) for name in self._held.names(_TURN)
        )

    def admit(self, count: int = 1) -> None:
        """Release the next ``count`` partitions; all files in a partition appear at once."""
        released_turns, self.turns = self.turns[:count], self.turns[count:]
        for turn in released_turns:
            (self._held / f"{_TURN}={turn}").rename(self._live / str(turn))


class PlannedCrash(RuntimeError):
    """A failure injected to test recovery."""


class CrashOnce:
    """A store wrapper that crashes the job once, right after writing ``batch_number``, if set."""

    def __init__(self, store: Store, batch_number: int | None) -> None:
        self.store = store
        self.batch_number = batch_number
        self.crashed = False
        self.draft_target = getattr(store, "draft_target", None)

    def open(self, layout: Layout) -> BatchWriter:
        writer = self.store.open(layout)

        def write_then_crash(rows: DataFrame, batch: Batch) -> bool | None:
            result = writer(rows, batch)
            if batch.number == self.batch_number and not self.crashed:
                self.crashed = True
                raise PlannedCrash(
                    f"batch {batch.number} was stored but is not committed"
                )
            return result

        return write_then_crash

    def read(self) -> DataFrame:
        return self.store.read()


class NonTransactionalStore:
    """A keyed store wrapper that simulates a search index, with no batch tracking or transactions.

    If ``torn_batch`` is set, it crashes the job once after a partial write of that batch.
    """

    def __init__(self, store: Store, torn_batch: int | None = None) -> None:
        self.store, self.torn_batch = store, torn_batch

    def open(self, layout: Layout) -> BatchWriter:
        upsert = self.store.open(layout)

        def process_batch(rows: DataFrame, batch: Batch) -> None:
            is_partial_write = batch.number == self.torn_batch
            upsert(
                rows.filter(F.hash(*layout.keys) > 0) if is_partial_write else rows,
                Batch(uuid4().hex),
            )
            if is_partial_write:
                self.torn_batch = None
                raise PlannedCrash(f"only a part of batch {batch.number} was stored")

        return process_batch

    def read(self) -> DataFrame:
        return self.store.read()


def retry_on_injected_crash(run: Callable[[], None]) -> None:
    """Call ``run``, retrying whenever a query fails with a ``PlannedCrash``."""
    while True:
        try:
            return run()
        except StreamingQueryException as exc:
            if PlannedCrash.__name__ not in str(exc):
                raise


class Replay:
    """Run a job over captured data with a fresh checkpoint.

    ``clock`` is the name of the arrival timestamp column.
    """

    def __init__(
        self, capture: ParquetSource, starter: JobStarter, clock: str = "broker_ts"
    ) -> None:
        self.capture = capture
        self.starter = starter
        self.clock = clock
        self.checkpoint = create_scratch_dir(capture.spark).path

    def in_one_run(self) -> None:
        """Run the job on the whole capture."""
        self._drain(self.capture)

    def with_restart(self, *stop_times: datetime) -> None:
        """Stop and resume the job at each of ``stop_times``, or once midway by default."""
        for snapshot in capture_snapshots(self.capture, self.clock, stop_times):
            self._drain(snapshot)

    def day_by_day(
        self,
        days_at_once: int = 1,
        schedule: Callable[[DataFrame, str], DataFrame] = by_day,
        at_stop: Callable[[], None] = lambda: None,
    ) -> None:
        """Deliver data to the running job by day, restarting it midway and after injected crashes.

        With ``days_at_once=1``, each day is exactly one micro-batch. ``at_stop`` is called midway,
        while the job is stopped.
        """
        with self._held_back(
            schedule(self.capture.read(), self.clock)
        ) as staged_source:
            self._follow(staged_source, days_at_once, len(staged_source.turns) // 2)
            at_stop()
            self._follow(staged_source, days_at_once)

    def in_clock_order(
        self, restart: bool = False, max_period: timedelta = 2 * DAY
    ) -> None:
        """Deliver bounded batches in arrival time order, regardless of file order.

        The watermark only advances between batches, so this keeps state from growing with the size
        of the capture. Each batch spans ``max_period``, or less if peak hourly volume requires it.
        """
        period_micros = to_micros(min(max_period, self._time_to_fill_a_batch()))
        time_bucket = floor(unix_micros(self.clock) / period_micros)
        with self._held_back(
            self.capture.read().withColumn(_TURN, time_bucket)
        ) as staged_source:
            if restart:
                self._follow(
                    staged_source, turns_to_leave=len(staged_source.turns) // 2
                )
            self._follow(staged_source)

    def _time_to_fill_a_batch(self) -> timedelta:
        batch_bytes = (
            _BATCH_BYTES_PER_CORE * self.capture.spark.sparkContext.defaultParallelism
        )
        if (capture_bytes := self.capture.size()) <= batch_bytes:
            return timedelta.max
        hourly_counts = (
            self.capture.read().groupBy(floor_time(self.clock, HOUR)).count()
        )
        (peak_hour_fraction,) = hourly_counts.agg(
            F.max("count") / F.sum("count")
        ).first()
        return max(HOUR * (batch_bytes / (capture_bytes * peak_hour_fraction)), SECOND)

    @contextmanager
    def _held_back(self, rows: DataFrame) -> Iterator[Arrivals]:
        with sized_for(self.capture), short_lived_scratch(
            self.capture.spark
        ) as scratch_dir:
            yield Arrivals(rows, scratch_dir, self.capture.size())

    def _follow(
        self, staged_source: Arrivals, turns_per_step: int = 1, turns_to_leave: int = 0
    ) -> None:
        def run() -> None:
            with self.starter(
                staged_source.live, self.checkpoint, AS_SOON_AS_POSSIBLE
            ) as job:
                job.process_available()
                while len(staged_source.turns) > turns_to_leave:
                    staged_source.admit(turns_per_step)
                    job.process_available()

        retry_on_injected_crash(run)

    def _drain(self, rows: ParquetSource) -> None:
        def run() -> None:
            self.starter(rows, self.checkpoint, AVAILABLE_NOW).await_termination()

        with sized_for(self.capture):
            retry_on_injected_crash(run)
