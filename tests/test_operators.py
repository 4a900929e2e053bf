"""Tests comparing the generic operators with reference implementations on skewed data."""

import random
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    spark_partition_id,
    udf,
    zeroifnull,
)

from streamlens.operators import ordered
from streamlens.operators.lookups import lookup_join
from streamlens.operators.ordered import running_max, running_min, running_sum
from streamlens.operators.ranges import (
    BLOCK,
    block_of,
    count_distinct_in_block,
    in_range,
    coarse_range_filter,
    explode_ranges_by_block,
)
from streamlens.operators.ranking import latest_per_key, latest_n_distinct
from streamlens.operators.routing import ByKey, RoundRobin
from streamlens.operators.summaries import exact_percentile, frequent_items
from tests.support import (
    assert_same_rows,
    timestamp_at,
    frame,
    get_physical_plan,
    collect_sorted_rows,
)

SKEWED_KEYS = ["hot", "hot", "hot", "a", "b", "c"]


@pytest.fixture
def dice():
    return random.Random(1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_standard_join(spark, either_size, dice, how):
    ids = dice.choices([7] * 5 + [None] * 3 + [1, 2, 3, 9, 9, 9], k=150)
    df = frame(spark, [(key, "copy") for key in ids], "id INT, note STRING")
    lookup_rows = [(7, "x"), (7, "y"), (1, "z"), (None, "none"), (4, "unused")]
    lookup_df = frame(spark, lookup_rows, "id BIGINT, label STRING")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["id"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "id", how))


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 640, numPartitions=16).select(
        (col("id") * 0).alias("id")
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("id").count(), ["id"])
    partition_sizes = Counter(
        collect_sorted_rows(
            joined_df.select(spark_partition_id().alias("task"), "count")
        )
    )
    assert sum(partition_sizes.values()) == 640 and max(partition_sizes.values()) <= 320


def test_lookup_join_broadcasts_only_small_tables(spark):
    df = spark.range(10**9)
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(df, spark.range(10), ["id"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(df, spark.range(10**8), ["id"])
    )


@pytest.mark.parametrize("slicing", ["counter", "balanced"])
def test_sliced_scan_matches_window_functions(spark, as_if_large, dice, slicing):
    rows = [
        (dice.choice(SKEWED_KEYS), n, dice.choice([None, *range(-3, 9)]))
        for n in range(-60, 60)
    ]
    df = frame(
        spark, dice.sample(rows, len(rows)), "key STRING, n BIGINT, value BIGINT"
    )
    if slicing == "counter":
        sliced_df = ordered.slice_by_counter(df, "n", bits=3)
    else:
        sliced_df = ordered.slice_by_range(df, ["key"], ["n"])
    assert sliced_df.filter("key = 'hot'").select(ordered.SLICE).distinct().count() > 1

    result_df = ordered.scan(
        sliced_df,
        ["key"],
        ["n"],
        total=running_sum("value"),
        high=running_max("value", "before"),
        low=running_min("value", "after"),
    )
    window = Window.partitionBy("key").orderBy("n")
    expected_df = df.select(
        "n",
        zeroifnull(F.sum("value").over(window)),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("value").over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "n", "total", "high", "low"),
        expected_df.collect(),
    )


def test_as_of_join_matches_latest_version_at_or_before_each_fact(
    spark, as_if_large, dice
):
    facts = [
        (n, dice.choice([*SKEWED_KEYS, None]), timestamp_at(dice.randrange(8)))
        for n in range(80)
    ]
    facts += facts[:5]
    versions = [
        (key, timestamp_at(minute), dice.choice([None, "x", "y"]))
        for key in ("hot", "a", None)
        for minute in (2, 3, 6)
    ]

    def get_version_as_of(key, ts):
        candidates = [
            v[1:] for v in versions if key is not None and v[0] == key and v[1] <= ts
        ]
        return candidates[-1] if candidates else (None, None)

    joined_df = ordered.as_of_join(
        frame(spark, facts, "n INT, key STRING, time TIMESTAMP"),
        frame(spark, versions, "key STRING, time TIMESTAMP, label STRING"),
        "key",
        "time",
        "version",
    )
    expected = [(n, *get_version_as_of(key, ts)) for n, key, ts in facts]
    assert_same_rows(
        collect_sorted_rows(joined_df, "n", "version.time", "version.label"), expected
    )


def test_with_recent_values_returns_latest_values_in_lookback_window(
    spark, either_size, dice
):
    lookback = timedelta(minutes=3)
    events = sorted(
        (
            dice.choice(SKEWED_KEYS),
            timestamp_at(dice.randrange(-30, 30)),
            n,
            dice.choice([n, n, None]),
        )
        for n in range(200)
    )
    expected = []
    for i, (key, ts, n, _) in enumerate(events):
        recent_events = (
            e for e in reversed(events[:i]) if e[0] == key and ts - e[1] <= lookback
        )
        values = [value for *_, value in recent_events if value is not None]
        expected.append((n, *(values + [None, None])[:2]))

    df = frame(
        spark, events + events[::3], "key STRING, time TIMESTAMP, n INT, value INT"
    )
    result_df = ordered.with_recent_values(
        df, "key", ["time", "n"], col("value"), lookback, places=2
    )
    assert_same_rows(((row.n, *row.recent) for row in result_df.collect()), expected)


def test_number_rows_matches_zero_based_row_number(spark, either_size, dice):
    rows = [(dice.choice(SKEWED_KEYS), n) for n in dice.sample(range(999), 150)]
    df = frame(spark, rows, "key STRING, n INT")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("n")) - 1
    numbered_df = ordered.number_rows(df, "number", ["key"], ["n"])
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        df.withColumn("number", row_number)
    )


def test_row_numbers_are_contiguous_after_task_retry(spark):
    @udf("long")
    def fail_once_and_get_attempt(n):
        attempt = TaskContext.get().attemptNumber()
        if n == 70 and attempt == 0:
            raise OSError("this executor is lost")
        return attempt

    df = spark.range(0, 100, numPartitions=2).withColumn(
        "attempt", fail_once_and_get_attempt("id")
    )
    numbered_rows = collect_sorted_rows(
        ordered.number_rows(df, "number"), "number", "attempt"
    )
    assert numbered_rows == [(n, n // 50) for n in range(100)]


def test_range_join_matches_brute_force(spark, dice):
    positions = [-(2**63), -65, -1, 0, 63, 64, 70_000, 2**31, 2**50, 2**63 - 1]
    points = [(key, position) for key in "ab" for position in dice.sample(positions, 8)]
    ranges = [
        (n, dice.choice("aabc"), *dice.choices([*positions, None, None], k=2))
        for n in range(90)
    ]
    expected = [
        (n, position)
        for n, key, start, end in ranges
        for point_key, position in points
        if point_key == key
        and (start is None or start <= position)
        and (end is None or position < end)
    ]
    points_df = frame(spark, points, "key STRING, spot BIGINT")
    ranges_df = frame(spark, ranges, "n INT, key STRING, start BIGINT, end BIGINT")
    blocks_df = explode_ranges_by_block(
        ranges_df, points_df, ["key"], "spot", "start", "end"
    )
    joined_df = points_df.withColumn(BLOCK, block_of("spot")).join(
        blocks_df, ["key", BLOCK]
    )
    assert_same_rows(
        collect_sorted_rows(
            joined_df.filter(in_range("spot", "start", "end")), "n", "spot"
        ),
        expected,
    )


@pytest.mark.parametrize("keys", [0, 3, 100])
def test_coarse_range_filter_prunes_rows_with_predicate_pushdown(spark, tmp_path, keys):
    points_df = spark.range(100 * 50).selectExpr("id DIV 50 AS key", "id % 50 AS spot")
    points_df.write.parquet(str(tmp_path / "points"))
    bounds = [(key, 40 + key % 5, None) for key in range(keys)]
    ranges_df = frame(spark, bounds, "key BIGINT, start BIGINT, end BIGINT")
    predicate = coarse_range_filter(ranges_df, "key", "spot", "start", "end")
    filtered_df = spark.read.parquet(str(tmp_path / "points")).filter(predicate)
    points_in_range = {
        (key, position) for key, start, _ in bounds for position in range(start, 50)
    }
    assert (
        points_in_range
        <= set(collect_sorted_rows(filtered_df))
        <= set(product(range(keys), range(40, 50)))
    )
    assert not keys or "GreaterThanOrEqual(spot,40)" in get_physical_plan(filtered_df)


def test_count_distinct_in_block_matches_count_distinct(spark, dice):
    rows = [
        (position,)
        for position in [-(2**63), 2**63 - 1, *dice.choices(range(-130, 130), k=900)]
    ]
    grouped = frame(spark, rows, "spot BIGINT").groupBy(block_of("spot").alias("block"))
    counts_df = grouped.agg(count_distinct_in_block("spot").alias("n"))
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        grouped.agg(count_distinct("spot").alias("n"))
    )


def test_latest_per_key_preserves_nulls(spark):
    versions = [("a", 2, None), ("a", 1, "old"), (None, 1, "old"), (None, 3, "new")]
    df = frame(spark, versions, "key STRING, n INT, label STRING")
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["n"])) == [
        ("a", 2, None),
        (None, 3, "new"),
    ]


@pytest.mark.parametrize("distinct_rows", [3, 300])
def test_latest_n_distinct_does_not_count_duplicates_toward_limit(spark, distinct_rows):
    rows = [(n // 2, n) for n in range(distinct_rows)]
    df = frame(spark, rows + rows[-1:] * 100, "time INT, n INT")
    latest_rows = collect_sorted_rows(
        latest_n_distinct(df, ["time", "n"], 5), "recency", "n"
    )
    assert latest_rows == list(enumerate(range(distinct_rows)[::-1][:5], 1))


def test_round_robin_resumes_from_previous_batch(spark):
    routed_df = RoundRobin(3, ["id"]).place(spark.range(4), sent=2)
    assert collect_sorted_rows(routed_df) == [
        (0, 2, 0),
        (1, 0, 0),
        (2, 1, 0),
        (3, 2, 1),
    ]


def test_by_key_routes_same_key_to_one_partition_and_distributes_null_keys(spark):
    messages = [(key, str(n)) for key in ("k", None) for n in range(60)]
    routed_df = ByKey(4).assign(
        frame(spark, messages, "msg_key STRING, msg_value STRING")
    )
    partition_counts_df = routed_df.groupBy("msg_key").agg(
        count_distinct("to_partition").alias("partitions")
    )
    assert collect_sorted_rows(partition_counts_df) == [("k", 1), (None, 4)]


def test_frequent_items_stay_within_error_bound_across_merges(spark, dice):
    num_counters = 9
    summary = []
    exact_counts = Counter()
    for batch in range(4):
        items = dice.choices(
            ["hot"] * 20 + [f"hot{batch}"] * 15 + [*map(str, range(60))], k=200
        )
        exact_counts.update(items)
        weighted_df = frame(
            spark, summary + [(item, 1) for item in items], "item STRING, n BIGINT"
        )
        summary = collect_sorted_rows(
            frequent_items(weighted_df, "item", "n", num_counters)
        )
        assert len(summary) <= num_counters + 1
        for item, count in exact_counts.items():
            assert (
                0
                <= count - dict(summary).get(item, 0)
                <= exact_counts.total() / (num_counters + 1)
            )


def test_exact_percentile_uses_nearest_rank(spark):
    groups = {
        "twenty": range(0, 200_000, 10_000),
        "more": range(21),
        "tied": [5] * 30 + [9, None],
    }
    rows = [(key, value) for key in groups for value in groups[key]] + [("none", None)]
    result_df = exact_percentile(
        frame(spark, rows, "key STRING, n BIGINT"), ["key"], "n", 95
    )
    assert collect_sorted_rows(result_df) == [
        ("more", 19),
        ("tied", 5),
        ("twenty", 180_000),
    ]
