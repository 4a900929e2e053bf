"""Stream-static joins and self-joins on the clickstream."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from streamlens.functions.clock import HOUR, MINUTE, floor_time, to_interval, shift_time
from streamlens.functions.json_text import may_contain_word
from streamlens.functions.urls import ITEM_PREFIX, page_path
from streamlens.operators.copies import COPIES, fold_copies, unfold_copies
from streamlens.operators.lookups import fits_broadcast, lookup_join
from streamlens.operators.payloads import parse_click_events, payload_text
from streamlens.schemas import MESSAGE_ID
from streamlens.sinks.base import Batch, Layout, Store, write_batch
from streamlens.sinks.folders import FolderTable, SnapshotTable, empty_dataframe
from streamlens.sources.topics import Feed
from streamlens.storage import cached, populate_cache, short_lived_scratch
from streamlens.streaming.event_time import (
    is_timely,
    lossless_watermark_delay,
    quarantine_untimely_events,
    with_quarantine_reason,
)
from streamlens.streaming.job import EVERY_5_SECONDS, Job

CLICK_TIMEOUT = 10 * MINUTE
_USER_AND_PAGE = ("user_id", "page_path")
_JOIN_KEY = (*_USER_AND_PAGE, "period")
_END_OF_FEED = Batch("end-of-feed")
_JOIN_SETTINGS = {
    # Both sides read the same feed, so either may advance the watermark. With the default policy,
    # a gap in clicks would stall the watermark and all views would accumulate in state.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
}


def enrich(events: DataFrame, accounts: DataFrame, pages: DataFrame) -> DataFrame:
    """Left join account and page attributes on ``user_id`` and ``page_path``; null if unmatched."""
    account_attrs = accounts.select("user_id", "tier", lit(True).alias("has_account"))
    page_attrs = pages.select("page_path", "page_kind", "category")
    events_with_account = lookup_join(events, account_attrs, ["user_id"], "left")
    return (
        lookup_join(events_with_account, page_attrs, ["page_path"], "left")
        .fillna(False, "has_account")
        .select(*events.columns, "has_account", "tier", "page_kind", "category")
    )


def start_enrichment(
    feed: Feed,
    accounts: DataFrame,
    pages: DataFrame,
    enriched: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
) -> Job:
    """Append every event that has an action, enriched with account and page attributes.

    Lookup tables are broadcast when small enough. Otherwise each batch is also scanned for skewed
    user and page keys, which are spread across tasks, and is cached so that it is parsed only once.
    """
    job = Job(checkpoint, trigger)
    events = (
        parse_click_events(
            job.follow(feed), ["user_id", "event_ts", "action", "page_url"]
        )
        .filter(isnotnull("action"))
        .select(
            *MESSAGE_ID, "user_id", "event_ts", "action", page_path().alias("page_path")
        )
    )
    empty_output_df = enrich(
        empty_dataframe(accounts.sparkSession, events.schema), accounts, pages
    )
    write_enriched = enriched.open(Layout(empty_output_df.schema))
    maybe_cached = (
        nullcontext if fits_broadcast(accounts) and fits_broadcast(pages) else cached
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with short_lived_scratch(batch_df.sparkSession), maybe_cached(batch_df):
            write_enriched(enrich(batch_df, accounts, pages), batch)

    return job.for_each_batch("events", events, process_batch)


def _item_events(messages: DataFrame, action: str | None = None) -> DataFrame:
    """Return item page views and clicks that have a user ID, optionally filtered by ``action``."""
    candidates = messages.filter(
        may_contain_word(payload_text(), ITEM_PREFIX.strip("/"))
    )
    return (
        parse_click_events(
            candidates, ["user_id", "event_ts", "page_url", "action"], action
        )
        .filter(isnotnull("user_id") & col("action").isin("view", "click"))
        .filter(col("page_url").startswith(ITEM_PREFIX))
        .withColumn("page_path", page_path())
        .select(*MESSAGE_ID, *_USER_AND_PAGE, "event_ts", "action", "broker_ts")
    )


def _resolve_untimely_store(
    untimely: Store | None, feed: Feed, checkpoint: str
) -> Store:
    return untimely or FolderTable(feed.source.spark, f"{checkpoint}/untimely")


def _candidate_view_periods(click_ts_col: str, within: timedelta) -> Column:
    """Explode a click into the two ``within``-sized time buckets that can hold matching views."""
    click_period = floor_time(click_ts_col, within)
    return explode(array(click_period, shift_time(click_period, -within)))


def start_view_click_pairs(
    feed: Feed,
    pairs: Store,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    within: timedelta = CLICK_TIMEOUT,
    tolerance: timedelta = HOUR,
    untimely: Store | None = None,
    expect_floods: bool = True,
) -> Job:
    """Append each pair of an item view and the same user's click on it at most ``within`` later.

    The join key includes the view's time bucket, so even a single user and page is spread across
    partitions and each event is compared only with events close in time. Watermarks evict state on
    both sides. Events outside ``tolerance`` or behind the watermark are quarantined in
    ``untimely``, which defaults to a table of that name in the checkpoint directory.

    No join key can distribute a burst of exact duplicates. With ``expect_floods``, duplicates are
    collapsed into a count before the join and expanded afterwards, at the cost of an Arrow step.
    Without it, the job stays in the JVM.
    """
    job = Job(checkpoint, trigger, _JOIN_SETTINGS)
    messages = job.follow(feed)
    untimely_store = _resolve_untimely_store(untimely, feed, checkpoint)
    quarantine_untimely_events(
        job, _item_events(messages), untimely_store, tolerance, deadline=col("event_ts")
    )

    def build_join_side(action: str, period: Column) -> DataFrame:
        timely_events = _item_events(messages, action).filter(is_timely(tolerance))
        events = timely_events.select(*_USER_AND_PAGE, "event_ts")
        counted_df = (
            fold_copies(events)
            if expect_floods
            else events.withColumn(COPIES, expr("1L"))
        )
        action_ts = col("event_ts").alias(f"{action}_ts")
        keyed_df = counted_df.select(
            *_USER_AND_PAGE, period.alias("period"), action_ts, COPIES
        )
        return keyed_df.withWatermark(
            f"{action}_ts", lossless_watermark_delay(tolerance)
        ).alias(action)

    views = build_join_side("view", floor_time("event_ts", within))
    clicks = build_join_side("click", _candidate_view_periods("event_ts", within))
    key_conditions = [col(f"view.{key}") == col(f"click.{key}") for key in _JOIN_KEY]
    time_condition = expr(
        f"click_ts >= view_ts AND click_ts <= view_ts + INTERVAL {to_interval(within)}"
    )
    pair_count = (col(f"view.{COPIES}") * col(f"click.{COPIES}")).alias(COPIES)
    joined_df = views.join(clicks, [*key_conditions, time_condition]).select(
        "view.user_id", "view.page_path", "view_ts", "click_ts", pair_count
    )
    write_pairs = pairs.open(Layout(joined_df.drop(COPIES).schema))

    def process_batch(batch_df: DataFrame, batch: Batch) -> bool | None:
        return write_pairs(
            unfold_copies(batch_df) if expect_floods else batch_df, batch
        )

    return job.for_each_batch("pairs", joined_df, process_batch)


def start_unanswered_views(
    feed: Feed,
    unanswered: Store,
    checkpoint: str,
    trigger: str = "5 minutes",
    within: timedelta = CLICK_TIMEOUT,
    tolerance: timedelta = HOUR,
    untimely: Store | None = None,
) -> Job:
    """Append each item view with no matching click, once such a click can no longer arrive.

    A stream-stream outer join would produce every view-click pair only to discard it, and would
    never emit the final views. Instead, each batch compares pending views with the first and last
    click of each time bucket, and saves unresolved events to a state table in the checkpoint
    directory. After the feed ends, call :func:`flush_unmatched_views` to emit the remaining views.

    Events outside ``tolerance``, or in a time range that is already finalized, are quarantined in
    ``untimely``, which defaults to a table of that name in the checkpoint directory.
    """
    job = Job(checkpoint, trigger)
    item_events = _item_events(job.follow(feed))
    state_table = _pending_views_table(feed.source.spark, checkpoint)
    write_state = state_table.open(Layout(item_events.schema))
    write_unmatched = unanswered.open(Layout(_select_views(item_events).schema))
    untimely_store = _resolve_untimely_store(untimely, feed, checkpoint)
    write_untimely = untimely_store.open(
        Layout(with_quarantine_reason(item_events, tolerance).schema)
    )

    is_new = col("is_new")
    is_view = col("action") == "view"

    def get_max_broker_times(combined_df: DataFrame) -> list[Column]:
        """Return the max broker time before and after a batch. Late events do not advance it."""
        broker_micros = unix_micros("broker_ts")
        max_times = populate_cache(
            combined_df.select("is_new", "event_ts", "broker_ts"),
            then=F.max(when(~is_new, broker_micros)),
            now=F.max(when(~is_new | is_timely(tolerance), broker_micros)),
        )
        return [
            timestamp_micros(lit(max_times[name]).cast("long"))
            for name in ("then", "now")
        ]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if state_table.holds(batch):
            return
        state_df = state_table.read().withColumn("is_new", lit(False))
        combined_df = batch_df.withColumn("is_new", lit(True)).unionByName(state_df)
        with short_lived_scratch(batch_df.sparkSession), cached(combined_df):
            previous_broker_ts, current_broker_ts = get_max_broker_times(combined_df)
            is_finalized = col("event_ts") < shift_time(previous_broker_ts, -tolerance)
            is_valid = ~is_new | (is_timely(tolerance) & ~is_finalized.eqNullSafe(True))
            write_untimely(
                with_quarantine_reason(
                    combined_df.filter(~is_valid).drop("is_new"), tolerance
                ),
                batch,
            )
            events = combined_df.filter(is_valid).drop("is_new")
            match_deadline = when(is_view, shift_time("event_ts", within)).otherwise(
                col("event_ts")
            )
            is_expired = match_deadline < shift_time(current_broker_ts, -tolerance)
            with cached(_unmatched_views(events, within)) as views:
                write_unmatched(_select_views(views.filter(is_expired)), batch)
                pending_df = views.union(
                    events.filter(col("action") == "click")
                ).filter(~is_expired)
                # A sentinel row carries the broker time over to the next batch.
                sentinel_df = batch_df.sparkSession.range(1, numPartitions=1).select(
                    current_broker_ts.alias("broker_ts")
                )
                write_state(pending_df.unionByName(sentinel_df, True), batch)

    return job.for_each_batch("views", item_events, process_batch)


def flush_unmatched_views(
    spark: SparkSession, unanswered: Store, checkpoint: str
) -> None:
    """Append the views that are still pending after the feed has permanently ended."""
    write_batch(
        unanswered,
        _select_views(_pending_views_table(spark, checkpoint).read()),
        _END_OF_FEED,
    )


def _pending_views_table(spark: SparkSession, checkpoint: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{checkpoint}/waiting", retention=timedelta(0))


def _select_views(events: DataFrame) -> DataFrame:
    views = events.filter(col("action") == "view")
    return views.select(*MESSAGE_ID, *_USER_AND_PAGE, col("event_ts").alias("view_ts"))


def _unmatched_views(events: DataFrame, within: timedelta) -> DataFrame:
    """Return the views that have no matching click in ``events``.

    With time buckets of length ``within``, each view needs to be checked against only two clicks:
    the last in its own bucket and the first in the next.
    """
    event_ts = col("event_ts")
    clicks = events.filter(col("action") == "click")
    is_same_period = floor_time(event_ts, within) == col("period")
    click_bounds = (
        clicks.withColumn("period", _candidate_view_periods("event_ts", within))
        .groupBy(*_JOIN_KEY)
        .agg(
            F.max(when(is_same_period, event_ts)).alias("last_own"),
            F.min(when(~is_same_period, event_ts)).alias("first_next"),
        )
    )
    views = events.filter(col("action") == "view").withColumn(
        "period", floor_time(event_ts, within)
    )
    has_click = (col("last_own") >= event_ts) | (
        col("first_next") <= shift_time(event_ts, within)
    )
    unmatched_df = lookup_join(views, click_bounds, _JOIN_KEY, "left").filter(
        ~has_click.eqNullSafe(True)
    )
    return unmatched_df.select(*events.columns)
