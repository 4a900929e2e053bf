"""Add-to-basket propensity model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    log1p,
    when,
)

from streamlens.functions.clock import DAY, to_micros, micros_between
from streamlens.functions.urls import ITEM_PREFIX, is_basket_add
from streamlens.models.learning import predict_probability
from streamlens.storage import materialize

_HORIZON_DAYS = 7
_HALF_LIVES_DAYS = (7, 28)


def basket_propensity(
    events: DataFrame, cutoff: datetime, training_weeks: int = 3
) -> DataFrame:
    """Predict the probability of a basket add in the week after ``cutoff`` for each existing user.

    The model is trained by moving the cutoff back one week at a time, where the outcome is already
    known. Later events only populate ``added``, against which ``score`` can be evaluated.
    """
    day = floor(micros_between(lit(cutoff), "received_at") / to_micros(DAY)).alias(
        "day"
    )
    user_days = (
        events.filter(
            isnotnull("user_id") & (col("received_at") < cutoff + _HORIZON_DAYS * DAY)
        )
        .groupBy("user_id", day)
        .agg(
            lit(1).alias("days"),
            count("*").alias("events"),
            count_if(col("page_url").startswith(ITEM_PREFIX)).alias("items"),
            count_if(is_basket_add()).alias("adds"),
        )
    )

    # Days are relative to the cutoff shifted by ``weeks_back``; negative days come before it.
    is_past = col("day") < 0
    features = {
        f"{metric}_{half_life}": log1p(
            F.sum(when(is_past, col(metric) * F.pow(2.0, col("day") / half_life)))
        )
        for metric in ("days", "events", "items", "adds")
        for half_life in _HALF_LIVES_DAYS
    }
    features["absence"] = log(-F.max(when(is_past, col("day"))))
    users = materialize(
        user_days.withColumn(
            "weeks_back", explode(lit(list(range(training_weeks + 1))))
        )
        .withColumn("day", col("day") + col("weeks_back") * _HORIZON_DAYS)
        .filter(col("day") < _HORIZON_DAYS)
        .groupBy("user_id", "weeks_back")
        .agg(
            F.sum(when(is_past, col("adds"))).alias("past_adds"),
            bool_or(~is_past & (col("adds") > 0)).alias("added"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter(isnotnull("past_adds"))
    )
    train_df = users.filter("weeks_back > 0")
    current_df = users.filter("weeks_back = 0")
    scored = predict_probability(train_df, "added", current_df, list(features), "score")
    return scored.select("user_id", "past_adds", "added", "score")
