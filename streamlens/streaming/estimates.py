"""Approximate streaming aggregations whose state size does not grow with cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from streamlens.functions.clock import utc_date
from streamlens.operators.payloads import (
    parse_click_events,
    has_email,
    parse_profile_records,
)
from streamlens.operators.summaries import (
    distinct_sketch,
    frequent_items,
    sketch_item_counts,
)
from streamlens.sinks.base import Batch, Layout, Store
from streamlens.sinks.folders import SnapshotTable
from streamlens.sources.topics import Feed
from streamlens.storage import cached
from streamlens.streaming.job import EVERY_5_SECONDS, Job

_TRACKED_PER_COUNTER = 15


def start_email_sketches(
    feed: Feed, sketches: Store, checkpoint: str, trigger: str = EVERY_5_SECONDS
) -> Job:
    """Maintain a daily count of profile records and an HLL sketch of their email addresses."""
    job = Job(checkpoint, trigger)
    daily_sketches = (
        parse_profile_records(job.follow(feed), {"email": "email"})
        .filter(has_email())
        .groupBy(utc_date("broker_ts").alias("as_of_date"))
        .agg(count("*").alias("records"), distinct_sketch("email").alias("emails"))
    )
    return job.upsert("sketches", daily_sketches, sketches, ["as_of_date"])


def estimated_document_counts(daily_sketches: DataFrame) -> DataFrame:
    """Return the cumulative record count and approximate distinct email count as of each day."""
    cumulative_window = Window.orderBy("as_of_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative_sketch = hll_union_agg("emails").over(cumulative_window)
    return daily_sketches.select(
        "as_of_date",
        F.sum("records").over(cumulative_window).alias("records"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_documents"),
    )


def start_url_summary(
    feed: Feed,
    summary: SnapshotTable,
    checkpoint: str,
    trigger: str = EVERY_5_SECONDS,
    counters: int = 2000,
) -> Job:
    """Maintain approximate click counts for the top URLs using a fixed number of counters.

    Each task reduces its clicks to a sketch, and the sketches are merged into the stored summary.
    ``all_clicks`` is exact. With ``unit = all_clicks / counters``, ``approx_clicks`` overestimates
    by at most 0.2 units and underestimates by at most 1.4, regardless of message order or batch
    boundaries.
    """
    job = Job(checkpoint, trigger)
    events = parse_click_events(job.follow(feed), ["page_url"], action="click")
    clicks = events.select("page_url").dropna()
    zero = lit(0).cast("long")
    schema_template = clicks.withColumns({"approx_clicks": zero, "all_clicks": zero})
    write_snapshot = summary.open(Layout(schema_template.schema))

    def merge_batch(df: DataFrame, batch: Batch) -> None:
        if summary.holds(batch):
            return
        previous = summary.read()
        with cached(
            sketch_item_counts(df, "page_url", _TRACKED_PER_COUNTER * counters)
        ) as sketches:
            totals = sketches.select("total").union(previous.agg(F.max("all_clicks")))
            all_clicks = totals.agg(F.sum("total")).first()[0]
            url_counts = previous.drop("all_clicks").union(
                sketches.select(inline("items"))
            )
            merged = frequent_items(url_counts, "page_url", "approx_clicks", counters)
            write_snapshot(
                merged.withColumn("all_clicks", lit(all_clicks).cast("long")), batch
            )

    return job.for_each_batch("summary", clicks, merge_batch)


def heavy_urls(summary: DataFrame, min_share: float = 0.0012) -> DataFrame:
    """Return the heavy hitters: URLs whose estimated share of clicks is at least ``min_share``.

    The defaults include every URL with a true share of at least 0.2% and none below 0.1%.
    """
    return summary.filter(col("approx_clicks") >= col("all_clicks") * min_share)
