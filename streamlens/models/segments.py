"""Behavioural user segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, log1p, stddev_pop

from streamlens.functions.urls import ADD_TO_BASKET, SEARCH_PAGE, is_page
from streamlens.models.learning import fraction_where, assemble_features
from streamlens.storage import materialize_with_metrics


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster users by how much they browse, click, search and add to the basket.

    Runs k-means on the four features, each divided by its standard deviation. Returns fewer than
    ``num_segments`` segments if there are fewer distinct feature vectors.
    """
    features = {
        "activity": log1p(count("*")),
        "click_share": fraction_where(col("action") == "click"),
        "search_share": fraction_where(is_page(SEARCH_PAGE)),
        "basket_share": fraction_where(is_page(ADD_TO_BASKET)),
    }
    users, stddevs = materialize_with_metrics(
        events.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(*(feature.alias(name) for name, feature in features.items())),
        **{name: stddev_pop(name) for name in features},
    )
    scaled = [col(name) / stddevs[name] for name in features if stddevs[name]]
    if not scaled:
        return users.withColumn("segment", lit(0))
    assembled = assemble_features(users, scaled)
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    )
    return k_means.fit(assembled).transform(assembled).drop("features")
