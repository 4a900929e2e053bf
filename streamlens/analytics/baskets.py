"""Basket analytics: funnels, attribution, abandonment and conversion probability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from streamlens.analytics.navigation import SESSION_TIMEOUT, build_navigation_steps
from streamlens.functions.clock import floor_time, utc_date
from streamlens.functions.urls import (
    ADD_TO_BASKET,
    CHECKOUT_PAGE,
    ITEM_PREFIX,
    START_PAGE,
    is_basket_add,
    is_page,
    page_path,
)
from streamlens.operators.graph import propagate
from streamlens.operators.lookups import lookup_join
from streamlens.operators.ordered import with_recent_values, number_runs
from streamlens.storage import materialize


def _is_item_view() -> Column:
    return (col("action") == "view") & col("page_url").startswith(ITEM_PREFIX)


def compute_daily_funnel(events: DataFrame) -> DataFrame:
    """Count users per day at each funnel stage: start page, item view, basket add and checkout.

    Two aggregations avoid sorting each user's events. The first finds their earliest start and
    latest checkout of the day. The second finds the first item view at or after that start and the
    last add at or before that checkout. Comparing these timestamps determines the stages reached.
    """
    is_view = col("action") == "view"
    stage = (
        when(is_view & is_page(START_PAGE), "start")
        .when(_is_item_view(), "item")
        .when(is_basket_add(), "add")
        .when(is_view & is_page(CHECKOUT_PAGE), "checkout")
    )
    group_cols = ["user_id", "event_date"]
    views_and_clicks = events.filter(col("action").isin("view", "click"))
    valid_events = views_and_clicks.filter(isnotnull("user_id") & isnotnull("event_ts"))
    projected = valid_events.select("user_id", "event_ts", stage.alias("stage")).filter(
        isnotnull("stage")
    )
    funnel_events = materialize(projected).withColumn(
        "event_date", utc_date("event_ts")
    )

    def get_stage_ts(name: str, condition: Column | bool = True) -> Column:
        return when((col("stage") == name) & condition, col("event_ts"))

    bounds = (
        funnel_events.filter(col("stage").isin("start", "checkout"))
        .groupBy(*group_cols)
        .agg(
            F.min(get_stage_ts("start")).alias("start"),
            F.max(get_stage_ts("checkout")).alias("checkout"),
        )
        .filter(isnotnull("start"))
    )
    user_days = (
        lookup_join(funnel_events, bounds, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.min(get_stage_ts("item", col("event_ts") >= col("start"))).alias("item"),
            F.max(get_stage_ts("add")).alias("add"),
            F.max(get_stage_ts("add", col("event_ts") <= col("checkout"))).alias(
                "checked_out_add"
            ),
        )
    )
    return user_days.groupBy("event_date").agg(
        count("*").alias("started"),
        count("item").alias("viewed_item"),
        count_if(col("add") >= col("item")).alias("added"),
        count_if(col("checked_out_add") >= col("item")).alias("checked_out"),
    )


def attribute_basket_adds(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Count basket adds per item, attributing each to the last item viewed in the same session.

    Unattributed adds are counted in a row with a null ``item_path``.
    """
    viewed_path = when(_is_item_view(), page_path())
    # On timestamp ties, sort views before adds regardless of event id.
    order_cols = ["event_ts", "is_add", "event_id"]
    views_and_adds = (
        events.filter(_is_item_view() | is_basket_add())
        .withColumns({"is_add": viewed_path.isNull(), "item_path": viewed_path})
        .select("user_id", *order_cols, "item_path")
    )
    has_user_and_ts = isnotnull("user_id") & isnotnull("event_ts")
    with_last_view = with_recent_values(
        views_and_adds.filter(has_user_and_ts),
        "user_id",
        order_cols,
        col("item_path"),
        SESSION_TIMEOUT,
    )
    adds = (
        with_last_view.filter("is_add")
        .withColumn("item_path", get("recent", 0))
        .drop("recent")
    )
    sessionless_adds = views_and_adds.filter(
        ~has_user_and_ts & col("is_add")
    ).distinct()
    return (
        adds.union(sessionless_adds)
        .groupBy("item_path")
        .agg(count("*").alias("adds"), count_distinct("user_id").alias("user_count"))
        .join(pages, col("item_path") == col("page_path"), "left")
        .select("item_path", "category", "adds", "user_count")
    )


def find_abandoned_baskets(events: DataFrame) -> DataFrame:
    """Return sessions whose last basket add was not followed by a checkout.

    Any event extends a session, regardless of action. Events are pre-aggregated by user and
    30-minute window, since a session cannot time out within one window.
    """
    event_ts = col("event_ts")
    is_checkout = (col("action") == "view") & is_page(CHECKOUT_PAGE)
    partial_sessions = (
        events.filter(isnotnull("user_id") & event_ts.isNotNull())
        .groupBy("user_id", floor_time(event_ts, SESSION_TIMEOUT))
        .agg(
            F.min(event_ts).alias("visit_start"),
            F.max(when(is_basket_add(), event_ts)).alias("last_add"),
            F.max(when(is_checkout, event_ts)).alias("last_checkout"),
            F.max(event_ts).alias("last_seen"),
        )
    )
    max_ts_aggs = (
        F.max(name).alias(name) for name in ("last_add", "last_checkout", "last_seen")
    )
    checked_out = coalesce(col("last_checkout") >= col("last_add"), lit(False))
    return (
        number_runs(
            partial_sessions, "user_id", "visit_start", "last_seen", SESSION_TIMEOUT
        )
        .groupBy("user_id", "run_no")
        .agg(F.min("visit_start").alias("visit_start"), *max_ts_aggs)
        .filter(isnotnull("last_add") & ~checked_out)
        .select("user_id", "visit_start", "last_add", "last_seen")
    )


def compute_conversion_probability(
    events: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Estimate, for each page, the probability that a visitor reaches a basket add before exiting.

    Navigation is modeled as a Markov chain with the observed transition frequencies. Reloads
    (self-loops) only delay the outcome, so they are excluded to speed up convergence.
    """
    is_view_or_add = (col("action") == "view") | is_basket_add()
    transition_counts = materialize(
        build_navigation_steps(events, is_view_or_add)
        .groupBy("from_path", "to_path")
        .count()
    )
    is_reload = col("from_path").eqNullSafe(col("to_path"))
    pages = transition_counts.groupBy(col("to_path").alias("node")).agg(
        F.sum("count").alias("event_count"),
        F.sum(when(~is_reload, col("count"))).alias("exits"),
    )
    # Reverse the edges so that probability propagates from each page to its predecessors.
    transitions = transition_counts.filter(
        ~is_reload & (col("from_path") != ADD_TO_BASKET)
    )
    edges = (
        lookup_join(
            transitions, pages.withColumnRenamed("node", "from_path"), ["from_path"]
        )
        .select("to_path", "from_path", col("count") / col("exits"))
        .toDF("src", "dst", "weight")
    )
    seeds = pages.filter(col("node") == ADD_TO_BASKET).select(
        "node", lit(1.0).alias("seed")
    )
    probabilities = propagate(edges, seeds, 0.9 * tolerance)
    return pages.join(probabilities, "node", "left").select(
        col("node").alias("page_path"),
        "event_count",
        least(zeroifnull("value"), lit(1.0)).alias("reach"),
    )
