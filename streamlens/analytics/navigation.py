"""Site navigation analytics based on each user's archived clickstream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    struct,
)

from streamlens.functions.clock import (
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
)
from streamlens.functions.urls import ITEM_PREFIX, START_PAGE, page_path
from streamlens.operators.graph import propagate, shortest_paths
from streamlens.operators.lookups import lookup_join
from streamlens.operators.ordered import with_recent_values, number_runs
from streamlens.operators.ranking import top_per_group
from streamlens.storage import materialize

# Maximum gap (inclusive) between a user's consecutive events in the same session.
SESSION_TIMEOUT = 30 * MINUTE
EVENT_ORDER = ("event_ts", "event_id")


def select_path_events(events: DataFrame, condition: Column) -> DataFrame:
    """Select the path analysis columns from events matching ``condition``.

    Events with a null user, timestamp or URL are dropped.
    """
    return (
        events.filter(condition)
        .filter(isnotnull("user_id") & isnotnull("event_ts") & isnotnull("page_url"))
        .select("user_id", *EVENT_ORDER, page_path().alias("page_path"))
    )


def build_navigation_steps(events: DataFrame, condition: Column) -> DataFrame:
    """Deduplicate matching events and add the session's previous path as ``from_path``."""
    with_previous = with_recent_values(
        select_path_events(events, condition),
        "user_id",
        EVENT_ORDER,
        col("page_path"),
        SESSION_TIMEOUT,
    )
    return with_previous.select(
        "user_id",
        get("recent", 0).alias("from_path"),
        col("page_path").alias("to_path"),
    )


def _is_view() -> Column:
    return col("action") == "view"


def _is_page_transition() -> Column:
    return col("from_path") != col("to_path")


def _with_transition_share(transition_counts: DataFrame) -> DataFrame:
    """Add ``move_share``, each row's fraction of all transitions out of its source page.

    Expects ``transition_counts`` to be materialized.
    """
    outgoing_totals = transition_counts.groupBy("from_path").agg(
        F.sum("moves").alias("leaving")
    )
    share = (col("moves") / col("leaving")).alias("move_share")
    return lookup_join(transition_counts, outgoing_totals, ["from_path"]).select(
        *transition_counts.columns, share
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions and distinct users per edge of the navigation graph, excluding reloads."""
    transitions = build_navigation_steps(events, _is_view()).filter(
        _is_page_transition()
    )
    transition_counts = transitions.groupBy("from_path", "to_path").agg(
        count("*").alias("moves"), count_distinct("user_id").alias("user_count")
    )
    return _with_transition_share(materialize(transition_counts))


def page_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank over page transitions, with each ``score`` within a relative ``tolerance``.

    Teleportation and dangling nodes both distribute rank uniformly across all pages. They only
    scale the solution, so it is enough to seed all pages equally and normalize once at the end.
    """
    transitions = build_navigation_steps(events, _is_view()).filter(
        _is_page_transition()
    )
    transition_counts = materialize(
        transitions.groupBy("from_path", "to_path").agg(count("*").alias("moves"))
    )
    edges = _with_transition_share(transition_counts).select(
        "from_path", "to_path", col("move_share") * damping
    )
    pages = transition_counts.select(
        explode(array("from_path", "to_path")).alias("node")
    ).distinct()
    seeds = pages.withColumn("seed", lit(1.0))
    # Errors in a score and in the total can add up, so each gets less than half the tolerance.
    raw_scores = propagate(edges.toDF("src", "dst", "weight"), seeds, 0.49 * tolerance)
    total = raw_scores.agg(F.sum("value")).scalar()
    return raw_scores.select(
        col("node").alias("page_path"), (col("value") / total).alias("score")
    )


def compute_page_depths(events: DataFrame, origin: str = START_PAGE) -> DataFrame:
    """Return each viewed page's shortest-path distance from ``origin`` and its predecessor.

    Paths follow observed transitions. Both values are null for unreachable pages.
    """
    distinct_steps = materialize(
        build_navigation_steps(events, _is_view())
        .select("from_path", "to_path")
        .distinct()
    )
    pages = distinct_steps.select(col("to_path").alias("node")).distinct()
    distances = shortest_paths(
        distinct_steps.filter(_is_page_transition()).toDF("src", "dst"),
        pages.filter(col("node") == origin),
    )
    return pages.join(distances, "node", "left").toDF("page_path", "depth", "via_path")


def summarize_landing_pages(events: DataFrame) -> DataFrame:
    """Aggregate session count, bounces and session length by landing page.

    Views are pre-aggregated by user and 30-minute window, since a session cannot time out within
    one window.
    """
    partial_sessions = (
        select_path_events(events, _is_view())
        .distinct()
        .groupBy("user_id", floor_time("event_ts", SESSION_TIMEOUT))
        .agg(
            F.min(struct(*EVENT_ORDER, "page_path")).alias("first"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("views"),
        )
    )
    sessions = (
        number_runs(
            partial_sessions, "user_id", "first.event_ts", "last_ts", SESSION_TIMEOUT
        )
        .groupBy("user_id", "run_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last_ts").alias("last_ts"),
            F.sum("views").alias("views"),
        )
    )
    bounces = count_if(col("views") == 1)
    return sessions.groupBy(col("first.page_path").alias("landing_path")).agg(
        count("*").alias("visits"),
        bounces.alias("bounces"),
        (bounces / count("*")).alias("bounce_rate"),
        avg("views").alias("mean_views"),
        (avg(micros_between("first.event_ts", "last_ts")) / to_micros(SECOND)).alias(
            "mean_seconds"
        ),
    )


def find_coviewed_items(events: DataFrame) -> DataFrame:
    """Return the top five co-viewed items for each item page, ranked by distinct users."""
    views = select_path_events(
        events, _is_view() & col("page_url").startswith(ITEM_PREFIX)
    )
    related_items = find_top_related_items(views.withColumnRenamed("page_path", "item"))
    return related_items.withColumnsRenamed(
        {"item": "item_path", "other": "other_path"}
    )


def find_top_related_items(
    item_views: DataFrame, max_distance: int = 3, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` co-occurring items for each ``item``, ranked by distinct users."""
    cooccurrences = count_item_cooccurrences(item_views, max_distance)
    top_items = top_per_group(
        cooccurrences, ["item"], [desc("user_count"), "other"], top_n
    )
    return top_items.select("item", "place", "other", "user_count")


def count_item_cooccurrences(item_views: DataFrame, max_distance: int = 3) -> DataFrame:
    """Count distinct users per co-occurring (``item``, ``other``) pair, emitting both directions.

    Two items co-occur when viewed in the same session, at most ``max_distance`` item views apart.
    """
    with_recent_items = with_recent_values(
        item_views, "user_id", EVENT_ORDER, col("item"), SESSION_TIMEOUT, max_distance
    )
    pairs = (
        with_recent_items.select("user_id", "item", explode("recent").alias("earlier"))
        .filter(col("item") != col("earlier"))
        .groupBy(
            least("item", "earlier").alias("a"), greatest("item", "earlier").alias("b")
        )
        .agg(count_distinct("user_id").alias("user_count"))
    )
    symmetric_pairs = stack(lit(2), "a", "b", "b", "a").alias("item", "other")
    return pairs.select(symmetric_pairs, "user_count")
