"""Bot detection from user behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from streamlens.functions.clock import MINUTE, floor_time
from streamlens.functions.urls import ITEM_PREFIX
from streamlens.models.learning import predict_probability
from streamlens.storage import materialize


def compute_behaviour_features(events: DataFrame) -> DataFrame:
    """Compute per-user features for event volume, event rate, action mix and dwell time."""
    is_timed_view = (col("action") == "view") & (col("duration_ms") >= 0)
    log_dwell = when(is_timed_view, log1p("duration_ms"))
    user_minutes = (
        events.filter(isnotnull("user_id"))
        .groupBy("user_id", floor_time(coalesce("event_ts", "received_at"), MINUTE))
        .agg(
            count("*").alias("events"),
            count_if(col("action") == "click").alias("clicks"),
            count_if(col("action") == "scroll").alias("scrolls"),
            count_if(col("page_url").startswith(ITEM_PREFIX)).alias("items"),
            count(log_dwell).alias("timed_views"),
            F.sum(log_dwell).alias("log_dwell"),
        )
    )
    count_cols = ("clicks", "scrolls", "items", "timed_views")
    mean_log_dwell = try_divide(F.sum("log_dwell"), F.sum("timed_views"))
    return user_minutes.groupBy("user_id").agg(
        log(F.sum("events")).alias("volume"),
        log(avg("events")).alias("mean_pace"),
        log(F.max("events")).alias("peak_pace"),
        *(
            (F.sum(name) / F.sum("events")).alias(f"share_of_{name}")
            for name in count_cols
        ),
        zeroifnull(mean_log_dwell).alias("mean_log_dwell"),
        (F.sum("timed_views") == 0).cast("double").alias("dwell_unknown"),
    )


def score_bots(
    events: DataFrame, accounts: DataFrame, test_every: int = 5
) -> DataFrame:
    """Predict a ``bot_score`` from 0 to 1 for every active user, training on labelled accounts.

    Labelled users whose id is divisible by ``test_every`` form the ``test`` subset. Their labels
    are held out of training, so they can be used to evaluate the scores.
    """
    features = compute_behaviour_features(events)
    subset = (
        when(isnull("is_bot"), "unlabelled")
        .when(col("user_id") % test_every == 0, "test")
        .otherwise("train")
    )
    labelled = features.join(accounts.select("user_id", "is_bot"), "user_id", "left")
    users = materialize(labelled.withColumn("subset", subset))
    train_df = users.filter(col("subset") == "train")
    scored = predict_probability(
        train_df, "is_bot", users, features.columns[1:], "bot_score"
    )
    return scored.select("user_id", "is_bot", "subset", "bot_score")
