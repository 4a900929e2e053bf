"""Event-time windows, sessions, joins and approximate aggregations on the click stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.lookups import HotKeys
from streamlens.plans.workspace import new_snapshot, new_table, replay_clicks
from streamlens.session import session_settings
from streamlens.sources.tables import load_table
from streamlens.streaming import estimates, joins, users, windows


def tumbling_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and sum their duration per action and event-time hour, including late events."""
    counts = new_table(spark)
    replay_clicks(spark, data_dir, windows.start_action_windows, counts).in_one_run()
    return counts.read()


def rolling_clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per user in one-hour windows that slide every thirty minutes."""
    counts = new_table(spark)
    replay_clicks(spark, data_dir, windows.start_rolling_clicks, counts).in_one_run()
    return counts.read()


def closed_window_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final counts per page for the ten-minute windows closed by the watermark."""
    counts = new_table(spark)
    untimely = new_table(spark)
    start_query = windows.start_closed_page_windows
    replay_clicks(spark, data_dir, start_query, counts, untimely).in_clock_order(
        restart=True
    )
    return counts.read()


def trending_pages_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed pages per hour, with their views in the previous hour."""
    views = new_table(spark)
    replay_clicks(spark, data_dir, windows.start_hourly_page_views, views).in_one_run()
    return windows.trending_pages(views.read())


def click_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per user and run of consecutive minutes with at least ten clicks each."""
    minute_counts = new_table(spark)
    replay_clicks(
        spark, data_dir, windows.start_busy_minutes, minute_counts
    ).in_one_run()
    return windows.burst_alerts(minute_counts.read())


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a thirty-minute inactivity gap, including late events."""
    fragments = new_table(spark)
    replay_clicks(
        spark, data_dir, users.start_session_fragments, fragments
    ).with_restart()
    return users.sessions(fragments.read())


def finished_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions of on-time events closed by the watermark, each emitted once."""
    closed_sessions = new_table(spark)
    untimely = new_table(spark)
    start_query = users.start_finished_sessions
    replay_clicks(
        spark, data_dir, start_query, closed_sessions, untimely
    ).in_clock_order()
    return closed_sessions.read()


def user_activity_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last seen times, active days, clicks and last viewed page."""
    activity = new_table(spark)
    replay_clicks(spark, data_dir, users.start_user_activity, activity).with_restart()
    return activity.read()


def events_enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every streamed event with its account tier, page kind and page category."""
    accounts = load_table(spark, data_dir, "user_accounts")
    pages = load_table(spark, data_dir, "site_pages")
    enriched = new_table(spark)
    replay_clicks(
        spark, data_dir, joins.start_enrichment, accounts, pages, enriched
    ).in_one_run()
    return enriched.read()


def view_click_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join item views to the same user's clicks on that item within the next ten minutes."""
    pairs = new_table(spark)
    start_query = joins.start_view_click_pairs
    hot_keys = HotKeys.find(
        load_table(spark, data_dir, "click_messages"), ["msg_value"]
    )
    replay = replay_clicks(
        spark, data_dir, start_query, pairs, expect_floods=hot_keys is not None
    )
    # Skip no-data batches: pairs do not wait for the watermark, and the next batch evicts state.
    with session_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        replay.in_clock_order()
    return pairs.read()


def views_without_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item views with no click on that item by the same user in the next ten minutes."""
    unmatched_views = new_table(spark)
    replay = replay_clicks(
        spark, data_dir, joins.start_unanswered_views, unmatched_views
    )
    replay.in_clock_order()
    joins.flush_unmatched_views(spark, unmatched_views, replay.checkpoint)
    return unmatched_views.read()


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter URLs with a fixed-size sketch, including all with at least 0.2% of clicks."""
    summary = new_snapshot(spark)
    replay_clicks(
        spark, data_dir, estimates.start_url_summary, summary
    ).in_clock_order()
    return estimates.heavy_urls(summary.read())
