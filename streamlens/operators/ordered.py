"""Window functions for skewed keys that are too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which fails for a topic with
three partitions or a user with a third of the traffic. The operators here split each key's rows
into consecutive *slices*, run the window within each slice, and exchange only partial aggregates
between slices. The results are identical to those of the unsliced window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from streamlens.functions.clock import floor_time, to_micros, micros_between, shift_time
from streamlens.operators.lookups import lookup_join, materialize_if_large
from streamlens.storage import materialize

Frame = Literal["before", "through", "after"]

SLICE = "_slice"
MAX_SLICE_ROWS = 250_000
_SAMPLED_ROWS_PER_FULL_SLICE = 100


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a key's rows before, up to and including, or after the current row."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    frame: Frame

    def window(
        self, keys: Sequence[str], order: Sequence[str], own_row: bool
    ) -> WindowSpec:
        direction = desc if self.frame == "after" else asc
        window_spec = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return window_spec.rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)


def running_sum(value: Column | str, frame: Frame = "through") -> RunningAggregate:
    """Define a running sum, which is 0 for an empty frame."""
    return RunningAggregate(
        F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), value, frame
    )


def running_max(value: Column | str, frame: Frame = "through") -> RunningAggregate:
    """Define a running maximum.

    For a struct whose first fields are the order columns, this yields the latest value.
    """
    return RunningAggregate(F.max, greatest, value, frame)


def running_min(value: Column | str, frame: Frame = "through") -> RunningAggregate:
    """Define a running minimum, which is null for an empty frame."""
    return RunningAggregate(F.min, least, value, frame)


def slice_by_counter(
    rows: DataFrame, counter: Column | str, bits: int = 14
) -> DataFrame:
    """Assign slices by an integer that is unique within each key, such as an offset.

    This needs no shuffle and puts at most ``2 ** bits`` counter values into each slice.
    """
    # A nullable slice column would make the optimizer add a filter to one of the two branches in
    # which scan() reads its input, preventing reuse between them.
    return rows.withColumn(SLICE, coalesce(shiftright(counter, bits), lit(0)))


def slice_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign slices by range partitioning, which balances them regardless of the distribution.

    The sampled boundaries are nondeterministic, so the result is materialized in shared storage.
    """
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(SLICE, spark_partition_id()))


def scan(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, computed per key in ``order``, to a sliced DataFrame.

    Rows with a null key are dropped; wrap a key in a struct to treat null as a value.
    """
    sliced = sliced.filter(
        expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys) or "true")
    )
    slice_keys = [*keys, SLICE]
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    carry_cols = {
        f"_carried_{name}": agg.aggregate(name).over(
            agg.window(keys, [SLICE], own_row=False)
        )
        for name, agg in aggs.items()
    }
    carry_df = (
        slice_totals.withColumns(carry_cols)
        .drop(*aggs)
        .dropna("all", subset=list(carry_cols))
    )
    local_cols = {
        name: agg.aggregate(agg.value).over(
            agg.window(slice_keys, order, agg.frame == "through")
        )
        for name, agg in aggs.items()
    }
    combined_cols = {
        name: agg.combine(col(name), col(f"_carried_{name}"))
        for name, agg in aggs.items()
    }
    joined = sliced.withColumns(local_cols).join(carry_df, slice_keys, "left")
    return joined.withColumns(combined_cols).select(*sliced.columns, *aggs)


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, time: str, name: str
) -> DataFrame:
    """Join each fact to its key's latest version at or before its time, as the struct ``name``.

    ``versions`` must have one row per key and time. The struct is null for a fact with a null key
    or no matching version. Both inputs are unioned into one timeline, so no fact is ever paired
    with more than one version.
    """
    version = struct(
        time, *(column for column in versions.columns if column not in (key, time))
    )
    timeline = (
        versions.filter(isnotnull(key))
        .select(key, time, version.alias(name))
        # Nulls sort first, so versions precede facts with the same timestamp. The hash lets those
        # facts be split across slices.
        .unionByName(facts.withColumn("_fact", xxhash64(*facts.columns)), True)
        .withColumn("_key", struct(key))
    )
    order = [time, "_fact"]
    sliced = slice_by_range(timeline, [key], order)
    scanned = scan(sliced, ["_key"], order, **{"_current": running_max(name)})
    return scanned.filter(isnotnull("_fact")).select(
        *facts.columns, col("_current").alias(name)
    )


def with_recent_values(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    lookback: timedelta,
    places: int = 1,
) -> DataFrame:
    """Add ``recent``, an array of the key's previous ``places`` values, most recent first.

    ``order`` must start with the event time and uniquely identify an event; duplicate rows count
    as one event. Events with a null ``value`` or more than ``lookback`` earlier are skipped, and
    the array is padded with nulls.

    Since the lookback is bounded, slices are normally fixed time periods that each overlap the
    end of the previous one. That takes one shuffle and no partial aggregates. If sampling finds an
    oversized period, e.g. from a stuck clock or mass duplicates, range slices are used instead.
    """
    period = 8 * lookback
    fraction = min(1.0, _SAMPLED_ROWS_PER_FULL_SLICE / MAX_SLICE_ROWS)
    sampled = events.select(key, order[0]).sample(fraction, seed=0)
    period_counts = sampled.groupBy(key, floor_time(order[0], period)).count()
    periods_fit = period_counts.filter(
        col("count") > MAX_SLICE_ROWS * fraction
    ).isEmpty()

    entry = when(
        value.isNotNull(), struct(col(order[0]).alias("time"), value.alias("value"))
    )
    if periods_fit:
        lagged = _lookback_by_period(
            events, key, order, entry, places, lookback, period
        )
    else:
        lagged = _lookback_by_range(events, key, order, entry, places)

    lag_cols = (col(f"_back_{i + 1}") for i in range(places))
    values = (
        when(
            micros_between(lag_col["time"], order[0]) <= to_micros(lookback),
            lag_col["value"],
        )
        for lag_col in lag_cols
    )
    return lagged.select(*events.columns, array(*values).alias("recent"))


def _lookback_by_period(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    entry: Column,
    places: int,
    lookback: timedelta,
    period: timedelta,
) -> DataFrame:
    current = floor_time(order[0], period)
    overlap = floor_time(shift_time(order[0], lookback), period)
    periods = when(current == overlap, array(current)).otherwise(
        array(current, overlap)
    )
    sort_key = struct(*order)
    slice_window = Window.partitionBy(key, SLICE).orderBy(*order)
    # Only the SQL form of lag supports IGNORE NULLS.
    over_clause = f"OVER (PARTITION BY {key}, {SLICE} ORDER BY {', '.join(order)})"
    lag_cols = {
        f"_back_{offset}": expr(f"lag(_back_0, {offset}) IGNORE NULLS {over_clause}")
        for offset in range(1, places + 1)
    }
    return (
        events.withColumn(SLICE, explode(periods))
        .withColumn("_is_copy", sort_key.eqNullSafe(lag(sort_key).over(slice_window)))
        .filter(~col("_is_copy"))
        .withColumn("_back_0", entry)
        .withColumns(lag_cols)
        .filter(current == col(SLICE))
    )


def _lookback_by_range(
    events: DataFrame, key: str, order: Sequence[str], entry: Column, places: int
) -> DataFrame:
    sliced = slice_by_range(events.distinct(), [key], order).withColumn(
        "_back_0", entry
    )
    for offset in range(places):
        ordered_entry = struct(*order, col(f"_back_{offset}").alias("mark"))
        previous = running_max(when(isnotnull("_back_0"), ordered_entry), "before")
        sliced = scan(sliced, [key], order, _previous=previous)
        sliced = sliced.withColumn(f"_back_{offset + 1}", col("_previous.mark")).drop(
            "_previous"
        )
    return sliced


def number_rows(
    rows: DataFrame,
    name: str,
    keys: Sequence[str] = (),
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Number each key's rows consecutively from 0, by ``order`` or else in their existing order.

    Each task numbers its own rows, and only one count per task and key is aggregated. The
    partitioning is materialized in shared storage first, so task retries cannot change the
    numbering. Keys must not be null.
    """
    if order:
        rows = rows.repartitionByRange(*keys, *order)
    if keys or order:
        rows = rows.sortWithinPartitions(*keys, *order)
    position_cols = {
        "_task": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    materialized = materialize(rows.withColumns(position_cols))

    task_stats = materialized.groupBy(*keys, "_task").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    rows_before = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_task")) - col(
        "_size"
    )
    offsets = task_stats.select(
        *keys, "_task", (rows_before - col("_first")).alias("_shift")
    )
    row_number = (col("_serial") + col("_shift")).alias(name)
    joined = lookup_join(materialized, materialize_if_large(offsets), [*keys, "_task"])
    return joined.select(*rows.columns, row_number)


def number_runs(
    spans: DataFrame, key: str, start: str, end: str, max_gap: timedelta
) -> DataFrame:
    """Add ``run_no``, which increments when the gap between a key's spans exceeds ``max_gap``.

    Intended for events pre-aggregated per key and time period, so that the window sees at most
    one row per period regardless of how many events the key has.
    """
    key_window = Window.partitionBy(key).orderBy(start)
    gap = micros_between(lag(end).over(key_window), start)
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    return spans.withColumn(
        "run_no", count_if(gap > to_micros(max_gap)).over(running_window)
    )
