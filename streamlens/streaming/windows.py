"""Streaming aggregations over event-time windows.

By default these jobs update a window however late an event arrives, so they keep all windows in
state. Given an ``untimely`` dead-letter store, a job routes events there if their event time is
missing or more than ``tolerance`` from their broker time, and evicts each window once no other
event can change it. An event from a lagging partition is also routed there if one of its windows
has already been evicted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnotnull, window, zeroifnull

from streamlens.functions.clock import HOUR, MINUTE, floor_time, to_interval, shift_time
from streamlens.functions.urls import page_path
from streamlens.operators.ordered import number_runs
from streamlens.operators.ranking import top_per_group
from streamlens.sinks.base import Store
from streamlens.sources.topics import Feed
from streamlens.streaming.event_time import stream_timestamped_events
from streamlens.streaming.job import EVERY_5_SECONDS, Job


def _window_bounds() -> list[Column]:
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def _window_end(length: timedelta) -> Column:
    """Return the end of an event's tumbling window."""
    return shift_time(floor_time("event_ts", length), length)


def start_action_windows(
    feed: Feed,
    counts: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    length: timedelta = HOUR,
    untimely: Store | None = None,
    tolerance: timedelta = HOUR,
) -> Job:
    """Upsert the event count and total duration per action and tumbling window."""
    job = Job(checkpoint, trigger)
    fields = ["action", "duration_ms"]
    events_df = stream_timestamped_events(
        job, feed, fields, untimely, tolerance, _window_end(length)
    )
    # Sum as a decimal so that extreme durations cannot fail the job with an overflow.
    total_duration = zeroifnull(
        F.sum(col("duration_ms").cast("decimal(19, 0)"))
    ).try_cast("long")
    counts_df = (
        events_df.groupBy(window("event_ts", to_interval(length)), "action")
        .agg(
            F.count("*").alias("event_count"), total_duration.alias("total_duration_ms")
        )
        .select(*_window_bounds(), "action", "event_count", "total_duration_ms")
    )
    return job.upsert("windows", counts_df, counts, ["window_start", "action"])


def start_rolling_clicks(
    feed: Feed,
    counts: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    length: timedelta = HOUR,
    step: timedelta = 30 * MINUTE,
    untimely: Store | None = None,
    tolerance: timedelta = HOUR,
) -> Job:
    """Upsert the click count per user and sliding window."""
    job = Job(checkpoint, trigger)
    first_window_end = shift_time(
        floor_time(shift_time("event_ts", -length), step), length + step
    )
    clicks_df = stream_timestamped_events(
        job, feed, ["user_id"], untimely, tolerance, first_window_end, action="click"
    )
    counts_df = (
        clicks_df.groupBy(
            window("event_ts", to_interval(length), to_interval(step)), "user_id"
        )
        .agg(F.count("*").alias("click_count"))
        .select(*_window_bounds(), "user_id", "click_count")
    )
    return job.upsert("windows", counts_df, counts, ["window_start", "user_id"])


def start_closed_page_windows(
    feed: Feed,
    counts: Store,
    untimely: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    length: timedelta = 10 * MINUTE,
    tolerance: timedelta = HOUR,
) -> Job:
    """Append each window's final per-page counts once it has closed, then evict its state.

    Messages whose event time is missing or outside ``tolerance`` are routed to ``untimely``.
    """
    job = Job(checkpoint, trigger)
    fields = ["page_url", "action"]
    window_end = _window_end(length)
    events_df = stream_timestamped_events(
        job, feed, fields, untimely, tolerance, window_end, margin=timedelta(0)
    )
    counts_df = (
        events_df.groupBy(
            window("event_ts", to_interval(length)), page_path().alias("page_path")
        )
        .agg(
            F.count("*").alias("event_count"),
            count_if(col("action") == "click").alias("click_count"),
        )
        .select(_window_bounds()[0], "page_path", "event_count", "click_count")
    )
    return job.append("windows", counts_df, counts)


def start_hourly_page_views(
    feed: Feed,
    views: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    untimely: Store | None = None,
    tolerance: timedelta = HOUR,
) -> Job:
    """Upsert the view count per page and hour, for :func:`trending_pages` to rank."""
    job = Job(checkpoint, trigger)
    hourly_views_df = (
        stream_timestamped_events(
            job,
            feed,
            ["page_url"],
            untimely,
            tolerance,
            _window_end(HOUR),
            action="view",
        )
        .filter(isnotnull("page_url"))
        .groupBy(window("event_ts", to_interval(HOUR)), page_path().alias("page_path"))
        .agg(F.count("*").alias("view_count"))
        .select(col("window.start").alias("hour_start"), "page_path", "view_count")
    )
    return job.upsert("views", hourly_views_df, views, ["hour_start", "page_path"])


def trending_pages(hourly_views: DataFrame, count: int = 5) -> DataFrame:
    """Return the most viewed pages per hour, with their view counts from the previous hour."""
    top_pages_df = top_per_group(
        hourly_views, ["hour_start"], [desc("view_count"), "page_path"], count
    )
    shifted_df = hourly_views.withColumn("hour_start", shift_time("hour_start", HOUR))
    previous_hour_df = shifted_df.withColumnRenamed("view_count", "previous_views")
    return (
        top_pages_df.join(previous_hour_df, ["hour_start", "page_path"], "left")
        .fillna(0, "previous_views")
        .select("hour_start", "place", "page_path", "view_count", "previous_views")
    )


def start_busy_minutes(
    feed: Feed,
    minutes: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    min_clicks: int = 10,
    untimely: Store | None = None,
    tolerance: timedelta = HOUR,
) -> Job:
    """Upsert per-user one-minute windows that reach ``min_clicks``, for :func:`burst_alerts`."""
    job = Job(checkpoint, trigger)
    busy_minutes_df = (
        stream_timestamped_events(
            job,
            feed,
            ["user_id"],
            untimely,
            tolerance,
            _window_end(MINUTE),
            action="click",
        )
        .filter(isnotnull("user_id"))
        .groupBy("user_id", window("event_ts", to_interval(MINUTE)))
        .agg(F.count("*").alias("click_count"))
        .filter(col("click_count") >= min_clicks)
        .select("user_id", *_window_bounds(), "click_count")
    )
    return job.upsert("minutes", busy_minutes_df, minutes, ["user_id", "window_start"])


def burst_alerts(busy_minutes: DataFrame) -> DataFrame:
    """Return one alert per user and run of consecutive busy minutes."""
    return (
        number_runs(busy_minutes, "user_id", "window_start", "window_end", timedelta(0))
        .groupBy("user_id", "run_no")
        .agg(
            F.min("window_start").alias("alert_start"),
            F.max("window_end").alias("alert_end"),
            F.sum("click_count").alias("click_count"),
            F.max("click_count").alias("peak_clicks"),
        )
        .drop("run_no")
    )
