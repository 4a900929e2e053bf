"""Item recommendations based on view co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    sequence,
    sqrt,
    struct,
)

from streamlens.analytics.navigation import EVENT_ORDER, count_item_cooccurrences
from streamlens.functions.urls import page_path
from streamlens.operators.graph import connected_components
from streamlens.operators.lookups import lookup_join
from streamlens.operators.ordered import number_rows
from streamlens.operators.ranking import top_per_group
from streamlens.storage import materialize

# Subtracted from an item pair's user count, so that a pair seen only once carries little weight.
_DISCOUNT = 0.9
# Added to a cluster's viewer count, so that clusters of rarely viewed items score low.
_SHRINKAGE = 10


def recommend(events: DataFrame, pages: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each user's ``top_n`` highest-scoring unviewed items, ranked by ``place``.

    Items are clustered using all co-occurrences of items viewed close together. An item's score is
    its share of its cluster's viewers, times how many items of that cluster the user has viewed.
    Ties go to the more popular item, so a list is full as long as unviewed items exist.

    A cluster's items rank in the same order for every user. The exact top items are therefore
    among a few candidates per view, and the cost scales only with the number of views.
    """
    items = pages.filter(col("page_kind") == "item").select("page_path")
    all_views = events.filter((col("action") == "view") & isnotnull("user_id")).select(
        "user_id", *EVENT_ORDER, page_path().alias("page_path")
    )
    views = materialize(lookup_join(all_views, items, ["page_path"], "left_semi"))
    viewers = views.groupBy("page_path").agg(count_distinct("user_id").alias("viewers"))
    # From here on, an item's popularity rank serves as its id.
    ranks = materialize(
        number_rows(viewers, "item", order=[desc("viewers"), "page_path"])
    )
    ranked_views = lookup_join(views, ranks, ["page_path"]).select(
        "user_id", *EVENT_ORDER, "item"
    )

    pools = _rank_candidate_pools(
        ranks,
        materialize(
            count_item_cooccurrences(ranked_views.filter(isnotnull("event_ts")))
        ),
    )
    viewed = lookup_join(
        ranked_views.select("user_id", "item").distinct(), pools, ["item"]
    )
    candidates = _first_unviewed_slots(
        materialize(viewed.select("user_id", "shelf", "slot")), top_n
    )
    scored = (
        lookup_join(candidates, pools, ["shelf", "slot"])
        .groupBy("user_id", "item", "page_path")
        .agg(F.max(col("interest") * col("share")).alias("score"))
    )
    top_items = top_per_group(scored, ["user_id"], [desc("score"), "item"], top_n)
    return top_items.select("user_id", "place", col("page_path").alias("item_path"))


def _rank_candidate_pools(ranks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each item's popularity rank (``slot``) and ``share`` in two pools (``shelf``).

    One pool is the item's cluster, which includes the item it co-occurs with most strongly.
    The other is a fallback pool of all items with zero share, used to pad the recommendations.
    """
    totals = materialize(pairs.groupBy("other").agg(F.sum("user_count").alias("total")))
    strength = struct((col("user_count") - _DISCOUNT) / sqrt("total"), -col("other"))
    nearest = (
        lookup_join(pairs, totals, ["other"])
        .groupBy("item")
        .agg(max_by("other", strength))
    )
    clusters = connected_components(nearest.toDF("src", "dst")).toDF("item", "family")

    pooled = ranks.join(clusters, "item", "left").withColumn(
        "shelf", coalesce("family", "item")
    )
    ranked = number_rows(pooled, "slot", ["shelf"], ["item"])
    sizes = materialize(
        pooled.groupBy("shelf").agg(F.sum("viewers").alias("all_viewers"))
    )
    share = (col("viewers") / (col("all_viewers") + _SHRINKAGE)).alias("share")
    pools = lookup_join(ranked, sizes, ["shelf"]).select(
        "item", "page_path", "shelf", "slot", share
    )
    return materialize(
        pools.union(ranks.select("item", "page_path", lit(-1), "item", lit(0.0)))
    )


def _first_unviewed_slots(viewed: DataFrame, top_n: int) -> DataFrame:
    """Return unviewed slots, including the first ``top_n`` of each pool a user has viewed from.

    Such a slot is among the pool's first ``top_n``, or at most ``top_n`` after a viewed one. Its
    rank is also bounded by the number of items the user has viewed in that pool plus ``top_n``.
    """
    keys = ["user_id", "shelf"]
    interests = materialize(viewed.groupBy(*keys).agg(count("*").alias("interest")))
    near_top = lookup_join(viewed, interests, keys).filter(
        col("slot") < col("interest") + top_n
    )
    anchors = near_top.unionByName(interests.withColumn("slot", lit(-1)))
    next_slots = explode(sequence(col("slot") + 1, col("slot") + top_n))
    return materialize(
        anchors.withColumn("slot", next_slots).join(viewed, [*keys, "slot"], "anti")
    )
