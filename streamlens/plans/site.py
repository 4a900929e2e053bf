"""Reports and models built on the click event archive."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamlens.analytics import baskets, navigation, traffic
from streamlens.models import bots, propensity, recommendations, segments
from streamlens.plans.workspace import new_table
from streamlens.sinks.base import Batch, write_batch
from streamlens.sources.tables import load_table

# Predictive models train on events received before this timestamp; the rest are held out.
TRAINING_CUTOFF = datetime(2025, 2, 24, tzinfo=timezone.utc)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "click_archive")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "site_pages")


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize views, clicks, visitors and dwell time per page, even if unvisited or unlisted."""
    return traffic.summarize_page_engagement(
        _events(spark, data_dir), _pages(spark, data_dir)
    )


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, result clicks and searchers per search term."""
    return traffic.summarize_searches(_events(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of dwell time per page."""
    return traffic.estimate_dwell_quantiles(_events(spark, data_dir))


def active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users, plus new users, for each day."""
    return traffic.count_active_users(_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for each sign-up week cohort."""
    return traffic.retention(
        load_table(spark, data_dir, "user_accounts"), _events(spark, data_dir)
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event volume, flagging spikes and drops relative to the previous week."""
    return traffic.detect_volume_anomalies(_events(spark, data_dir))


def approx_visitors_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall visitors per page kind from stored daily sketches."""
    sketches = traffic.build_daily_visitor_sketches(
        _events(spark, data_dir), _pages(spark, data_dir)
    )
    sketch_table = new_table(spark)
    write_batch(sketch_table, sketches, Batch("archive"), keys=["day", "page_kind"])
    return traffic.rollup_visitor_sketches(sketch_table.read())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the navigation graph by counting page-to-page transitions."""
    return navigation.count_page_transitions(_events(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank in the navigation graph."""
    return navigation.page_rank(_events(spark, data_dir))


def page_depth_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reachable page's distance from the start page, in observed transitions."""
    return navigation.compute_page_depths(_events(spark, data_dir))


def landing_page_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize session count, bounce rate and session length per landing page."""
    return navigation.summarize_landing_pages(_events(spark, data_dir))


def items_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items viewed shortly before or after each item, ranked by user count."""
    return navigation.find_coviewed_items(_events(spark, data_dir))


def basket_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each funnel stage: start page, item, basket and checkout."""
    return baskets.compute_daily_funnel(_events(spark, data_dir))


def basket_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute basket adds to the user's last viewed item (last-touch attribution)."""
    return baskets.attribute_basket_adds(
        _events(spark, data_dir), _pages(spark, data_dir)
    )


def abandoned_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with a basket add and no later checkout, as candidates for a reminder."""
    return baskets.find_abandoned_baskets(_events(spark, data_dir))


def basket_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visitor on each page eventually adds an item to the basket."""
    return baskets.compute_conversion_probability(_events(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by browsing, click, search and basket-add activity."""
    return segments.segment_users(_events(spark, data_dir))


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active user's bot probability with a model trained on labelled accounts."""
    return bots.score_bots(
        _events(spark, data_dir), load_table(spark, data_dir, "user_accounts")
    )


def basket_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each user's probability of a basket add in the week after ``cutoff``."""
    return propensity.basket_propensity(_events(spark, data_dir), cutoff)


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five unviewed items per user, training on all users' views before ``cutoff``."""
    training_events = _events(spark, data_dir).filter(col("received_at") < cutoff)
    return recommendations.recommend(training_events, _pages(spark, data_dir))
