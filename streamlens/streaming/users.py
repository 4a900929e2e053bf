"""Streaming sessionization and per-user activity aggregation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    session_window,
    size,
    struct,
    when,
)

from streamlens.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    to_interval,
    shift_time,
    utc_date,
)
from streamlens.operators.ordered import number_runs
from streamlens.operators.payloads import parse_click_events
from streamlens.schemas import MESSAGE_ID
from streamlens.sinks.base import Store
from streamlens.sources.topics import Feed
from streamlens.streaming.event_time import stream_timestamped_events
from streamlens.streaming.job import EVERY_5_SECONDS, Job

SESSION_GAP = 30 * MINUTE


def _click_count() -> Column:
    return count_if(col("action") == "click").alias("click_count")


def start_session_fragments(
    feed: Feed,
    fragments: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    gap: timedelta = SESSION_GAP,
) -> Job:
    """Upsert partial aggregates per user and ``gap``-long period, for :func:`sessions` to merge.

    A user's events within one period always belong to the same session. A late event therefore
    updates only one stored row, even if it merges two sessions, and is never dropped as too late.
    """
    job = Job(checkpoint, trigger)
    fragments_df = (
        stream_timestamped_events(job, feed, ["user_id", "action"])
        .filter(isnotnull("user_id"))
        .groupBy("user_id", floor_time("event_ts", gap).alias("period"))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("event_count"),
            _click_count(),
        )
    )
    return job.upsert("fragments", fragments_df, fragments, ["user_id", "period"])


def sessions(fragments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge fragments into sessions, including open ones. Each ends ``gap`` after its last event."""
    return (
        number_runs(fragments, "user_id", "first_ts", "last_ts", gap)
        .groupBy("user_id", "run_no")
        .agg(
            F.min("first_ts").alias("session_start"),
            shift_time(F.max("last_ts"), gap).alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("click_count").alias("click_count"),
        )
        .drop("run_no")
    )


def start_finished_sessions(
    feed: Feed,
    finished: Store,
    untimely: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    gap: timedelta = SESSION_GAP,
    tolerance: timedelta = HOUR,
) -> Job:
    """Append each session once, when no on-time event can extend it, and evict its state.

    Messages that arrive too late, or whose event time is missing or outside ``tolerance``, are
    routed to the ``untimely`` dead-letter store.
    """
    job = Job(checkpoint, trigger)
    closed_sessions_df = (
        stream_timestamped_events(
            job,
            feed,
            ["user_id", "action"],
            untimely,
            tolerance,
            shift_time("event_ts", gap),
        )
        .filter(isnotnull("user_id"))
        .groupBy("user_id", session_window("event_ts", to_interval(gap)))
        .agg(count("*").alias("event_count"), _click_count())
        .select(
            "user_id",
            col("session_window.start").alias("session_start"),
            col("session_window.end").alias("session_end"),
            "event_count",
            "click_count",
        )
    )
    return job.append("sessions", closed_sessions_df, finished)


def start_user_activity(
    feed: Feed, activity: Store, checkpoint: str, trigger: str = EVERY_5_SECONDS
) -> Job:
    """Upsert one record per user: first and last seen, active days, clicks and last page viewed.

    Every field is a mergeable aggregate, so arrival order does not matter, and a user's state
    grows by at most one date per day.
    """
    job = Job(checkpoint, trigger)
    is_page_view = (col("action") == "view") & isnotnull("page_url")
    last_view = F.max(when(is_page_view, struct("event_ts", *MESSAGE_ID, "page_url")))
    activity_df = (
        parse_click_events(
            job.follow(feed), ["user_id", "event_ts", "action", "page_url"]
        )
        .dropna(subset=["user_id", "event_ts"])
        .groupBy("user_id")
        .agg(
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
            size(collect_set(utc_date("event_ts"))).cast("long").alias("active_days"),
            _click_count(),
            last_view["page_url"].alias("last_page"),
        )
    )
    return job.upsert("activity", activity_df, activity, ["user_id"])
