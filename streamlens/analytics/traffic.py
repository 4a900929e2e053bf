"""Reports on archived click events: pages, searches, audience and volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    sort_array,
    timestamp_micros,
    trunc,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from streamlens.functions.clock import HOUR, to_micros, utc_date, utc_week
from streamlens.functions.urls import SEARCH_PAGE, page_path, search_term
from streamlens.operators.lookups import lookup_join
from streamlens.operators.summaries import distinct_sketch
from streamlens.storage import materialize

_HOURS_PER_DAY = 24


def _count(action: str) -> Column:
    return count_if(col("action") == action)


def _filter_views_and_clicks(events: DataFrame) -> DataFrame:
    return events.filter(col("action").isin("view", "click") & isnotnull("page_url"))


def _is_timed_view() -> Column:
    return (col("action") == "view") & (col("duration_ms") >= 0)


def summarize_page_engagement(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Return views, clicks, visitors and mean dwell time for every listed or visited page."""
    page_stats = (
        _filter_views_and_clicks(events)
        .groupBy(page_path().alias("page_path"))
        .agg(
            _count("view").alias("view_count"),
            _count("click").alias("click_count"),
            count_distinct("user_id").alias("visitors"),
            try_divide(_count("click"), _count("view")).alias("click_rate"),
            avg(when(_is_timed_view(), col("duration_ms"))).alias("mean_dwell_ms"),
        )
    )
    all_pages = pages.select("page_path", "page_kind").join(
        page_stats, "page_path", "full"
    )
    return all_pages.fillna(0, ["view_count", "click_count", "visitors"])


def summarize_searches(events: DataFrame) -> DataFrame:
    """Count searches, result clicks and distinct users per search term."""
    return (
        _filter_views_and_clicks(events)
        .filter(col("page_url").startswith(f"{SEARCH_PAGE}?"))
        # explode() blocks pushdown of the filter below, so the term is decoded only once.
        .withColumn("term", explode(array(search_term())))
        .filter(isnotnull("term"))
        .groupBy("term")
        .agg(
            _count("view").alias("searches"),
            _count("click").alias("result_clicks"),
            count_distinct("user_id").alias("searchers"),
        )
    )


def estimate_dwell_quantiles(events: DataFrame, sketch_size: int = 1024) -> DataFrame:
    """Estimate the p50, p90 and p99 dwell time per page using KLL sketches.

    Every estimate is an observed duration. At the default sketch size, rank error is under 0.3%.
    """
    quantiles = (
        kll_sketch_get_quantile_bigint("sketch", lit(percent / 100)).alias(
            f"p{percent}_ms"
        )
        for percent in (50, 90, 99)
    )
    return (
        events.filter(_is_timed_view() & isnotnull("page_url"))
        .groupBy(page_path().alias("page_path"))
        .agg(
            F.count("*").alias("view_count"),
            kll_sketch_agg_bigint("duration_ms", sketch_size).alias("sketch"),
        )
        .select("page_path", "view_count", *quantiles)
    )


def count_active_users(events: DataFrame) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active users, and new users, for each active day.

    Each of a user's active days starts an interval that ends at their next one, capped at 28 days.
    The intervals never overlap, so a user is counted once per day without a distinct count.
    Intervals are pre-aggregated by start day and length before being exploded into days.
    """
    user_events = events.filter(isnotnull("user_id"))
    user_days = user_events.select("user_id", utc_date("received_at").alias("day"))
    window = Window.partitionBy("user_id").orderBy("day")
    span_days = least(datediff(lead("day").over(window), "day"), lit(28))
    interval_counts = (
        user_days.distinct()
        .select(
            "day",
            span_days.alias("length"),
            isnull(lag("day").over(window)).alias("new"),
        )
        .groupBy("day", "length", "new")
        .count()
    )

    def count_users(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    age = col("age")
    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .groupBy(date_add("day", age).alias("activity_date"))
        .agg(
            *(count_users(age < days).alias(f"users_{days}d") for days in (1, 7, 28)),
            count_users((age == 0) & col("new")).alias("new_users"),
        )
        .filter(col("users_1d") > 0)
    )


def retention(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Compute weekly retention for each sign-up cohort, starting with the sign-up week."""
    user_cohorts = accounts.select(
        "user_id", utc_week("signed_up_at").alias("cohort_week")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    week_no = (datediff("active_week", "cohort_week") / 7).cast("int").alias("week_no")
    return (
        events.select("user_id", utc_week("received_at").alias("active_week"))
        .distinct()
        .join(user_cohorts, "user_id")
        .filter(col("active_week") >= col("cohort_week"))
        .groupBy("cohort_week", week_no)
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "week_no", "cohort_size", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def detect_volume_anomalies(
    events: DataFrame, factor: int = 3, tolerance: int = 20
) -> DataFrame:
    """Compare each hour's event count with the median for that hour over the previous seven days.

    An hour is a ``spike`` or a ``drop`` if either value exceeds ``factor`` times the other plus
    ``tolerance``. Hours with no events count as 0.
    """
    hour = floor(unix_seconds("received_at") / HOUR.total_seconds()).alias("hour")
    hourly_counts = materialize(
        events.groupBy(hour).agg(F.count("*").alias("event_count"))
    )
    hour_range = hourly_counts.agg(
        sequence(F.min("hour"), F.max("hour")).alias("hours")
    )
    window = Window.partitionBy(pmod("hour", lit(_HOURS_PER_DAY))).orderBy("hour")
    prior_counts = sort_array(
        collect_list("event_count").over(window.rowsBetween(-7, -1))
    )
    count = col("event_count")
    baseline = col("baseline")
    anomaly_label = (
        when(count > baseline * factor + tolerance, "spike")
        .when(baseline > count * factor + tolerance, "drop")
        .otherwise("normal")
    )
    return (
        hour_range.select(explode("hours").alias("hour"))
        .join(hourly_counts, "hour", "left")
        .fillna(0, "event_count")
        .withColumn("week_before", prior_counts)
        .filter(size("week_before") == 7)
        .select(
            timestamp_micros(col("hour") * to_micros(HOUR)).alias("hour_start"),
            "event_count",
            get("week_before", 3).alias("baseline"),
        )
        .withColumn("verdict", anomaly_label)
    )


def build_daily_visitor_sketches(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the event count and an HLL sketch of identified users per day and page kind."""
    user_events = events.filter(isnotnull("user_id")).withColumn(
        "page_path", page_path()
    )
    return (
        lookup_join(
            user_events, pages.select("page_path", "page_kind"), ["page_path"], "left"
        )
        .groupBy(utc_date("received_at").alias("day"), "page_kind")
        .agg(
            F.count("*").alias("event_count"),
            distinct_sketch("user_id").alias("visitors"),
        )
    )


def rollup_visitor_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and estimated visitors by day, week and overall."""
    starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "all": lit(None).cast("date"),
    }
    periods = map_from_arrays(lit(list(starts)), array(*starts.values()))
    return (
        daily_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "page_kind")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_visitors"),
        )
    )
