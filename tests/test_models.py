"""Tests for model accuracy on held-out data, data leakage and degenerate inputs."""

import random
from collections import Counter
from datetime import timezone
from itertools import product

import numpy as np
import pytest

from streamlens.models import bots, propensity, recommendations, segments
from streamlens.plans import site
from streamlens.sources.tables import TABLE_SCHEMAS
from tests.support import (
    BASE_TIME,
    make_archived_events,
    assert_same_rows,
    timestamp_at,
    frame,
    group_by_key,
    collect_sorted_rows,
    select,
)

ACCOUNTS_SCHEMA = "user_id BIGINT, is_bot BOOLEAN"


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.1")


def compute_pairwise_auc(scores, labels) -> float:
    """Return ROC AUC: the fraction of positive/negative pairs ranked correctly, with ties as 0.5."""
    scores = np.array(scores, float)
    labels = np.array(labels, bool)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_bot_classifier_meets_auc_threshold_on_held_out_accounts(spark, tables):
    rows = site.bot_classifier(spark, tables).collect()
    splits_sql = """
        SELECT DISTINCT user_id, is_bot, CASE WHEN is_bot IS NULL THEN 'unlabelled'
                                              WHEN user_id % 5 = 0 THEN 'test' ELSE 'train' END
        FROM click_archive LEFT JOIN user_accounts USING (user_id) WHERE user_id IS NOT NULL"""
    assert_same_rows((row[:3] for row in rows), select(tables, splits_sql))
    assert all(0 <= row.bot_score <= 1 for row in rows)
    held_out = [(row.bot_score, row.is_bot) for row in rows if row.subset == "test"]
    assert compute_pairwise_auc(*zip(*held_out)) >= 0.8


def test_held_out_labels_do_not_leak_into_bot_scores(spark):
    bot_events = [
        (user_id, timestamp_at(seconds=n), "click", "/item/a")
        for user_id in (1, 2, 5)
        for n in range(20)
    ]
    human_events = [
        (user_id, timestamp_at(9 * n), "view", "/start")
        for user_id in (3, 4, 10)
        for n in range(user_id)
    ]
    events_df = make_archived_events(
        spark,
        *bot_events,
        *human_events,
        (6, None, None, None),
        (None, timestamp_at(), "view", "/"),
    )
    train_labels = [(1, True), (2, True), (3, False), (4, False)]

    def compute_scores(labels):
        scored_df = bots.score_bots(events_df, frame(spark, labels, ACCOUNTS_SCHEMA))
        return dict(collect_sorted_rows(scored_df, "user_id", "bot_score"))

    baseline = compute_scores([*train_labels, (5, True), (10, False)])
    assert baseline.keys() == {1, 2, 3, 4, 5, 6, 10} and baseline[5] > baseline[10]
    assert compute_scores([*train_labels, (5, False), (10, True)]) == pytest.approx(
        baseline
    )
    assert len(set(compute_scores([(1, True), (2, True), (10, False)]).values())) == 1


def test_propensity_beats_past_adds_baseline_and_is_calibrated(spark, tables):
    rows = collect_sorted_rows(site.basket_propensity(spark, tables))
    expected_sql = """
        SELECT user_id, count(*) FILTER (is_add AND is_past), bool_or(is_add AND NOT is_past)
        FROM (SELECT user_id, received_at < DATE '2025-02-24' AS is_past,
                     coalesce(action = 'click' AND page_path = '/basket/add', false) AS is_add
              FROM archived_events WHERE user_id IS NOT NULL AND received_at < DATE '2025-03-03')
        GROUP BY 1 HAVING bool_or(is_past)"""
    assert_same_rows((row[:3] for row in rows), select(tables, expected_sql))
    _, past_adds, labels, scores = zip(*rows)
    assert compute_pairwise_auc(scores, labels) > compute_pairwise_auc(
        past_adds, labels
    )
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.05)


def test_events_after_cutoff_do_not_leak_into_propensity_scores(spark):
    rng = random.Random(2)
    cutoff = BASE_TIME.replace(tzinfo=timezone.utc)
    past_events = [
        (
            user_id,
            timestamp_at(days=-rng.randint(1, 35)),
            *rng.choice([("click", "/basket/add"), (None,) * 2]),
        )
        for user_id in rng.choices([None, *range(12)], k=120)
    ]
    future_events = [
        (1, timestamp_at(), "click", "/basket/add?n=1"),
        (2, timestamp_at(days=7), "click", "/basket/add"),
    ]
    baseline_df = propensity.basket_propensity(
        make_archived_events(spark, *past_events), cutoff
    )
    all_events_df = make_archived_events(
        spark, *past_events, *future_events, (99, timestamp_at(), "view", "/")
    )
    result_df = propensity.basket_propensity(all_events_df, cutoff)
    baseline_scores = dict(collect_sorted_rows(baseline_df, "user_id", "score"))
    assert dict(collect_sorted_rows(result_df, "user_id", "score")) == pytest.approx(
        baseline_scores
    )
    assert collect_sorted_rows(result_df.filter("added"), "user_id") == [(1,)]


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, tables):
    rows = collect_sorted_rows(site.user_segments(spark, tables))
    features_sql = """
        SELECT user_id, ln(1 + count(*)), count(*) FILTER (action = 'click') / count(*),
               count(*) FILTER (page_path = '/find') / count(*),
               count(*) FILTER (page_path = '/basket/add') / count(*)
        FROM archived_events WHERE user_id IS NOT NULL GROUP BY 1"""
    assert_same_rows((row[:5] for row in rows), select(tables, features_sql))

    features, labels = np.array([row[1:5] for row in rows]), np.array(
        [row[5] for row in rows]
    )
    features /= features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    within_cluster_sse = ((features - centroids[labels]) ** 2).sum()
    assert within_cluster_sse <= 0.6 * ((features - features.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    "actions, kinds", [([], 0), ([None] * 3, 1), (["click", None, None], 2)]
)
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, actions, kinds):
    events_df = make_archived_events(
        spark,
        *((user_id, None, action, None) for user_id, action in enumerate(actions)),
    )
    labels = collect_sorted_rows(segments.segment_users(events_df), "segment")
    assert len(labels) == len(actions) and len(set(labels)) == kinds


def test_recommendation_hit_rate_beats_popularity_baseline(spark, tables):
    def get_viewed_items_by_user(comparison_op):
        item_views_sql = f"""
            SELECT DISTINCT user_id, page_path
            FROM archived_events JOIN site_pages USING (page_path)
            WHERE user_id IS NOT NULL AND action = 'view' AND page_kind = 'item'
              AND received_at {comparison_op} DATE '2025-02-24'"""
        return {
            user_id: set(items)
            for user_id, items in group_by_key(select(tables, item_views_sql)).items()
        }

    train_views = get_viewed_items_by_user("<")
    test_views = get_viewed_items_by_user(">=")
    rows = collect_sorted_rows(site.item_recommendations(spark, tables))
    assert [row[:2] for row in rows] == list(product(sorted(train_views), range(1, 6)))
    recs_by_user = group_by_key((user_id, item) for user_id, _, item in rows)
    assert all(
        len(set(recs_by_user[user_id]) - train_views[user_id]) == 5
        for user_id in train_views
    )

    viewer_counts = Counter(item for items in train_views.values() for item in items)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    model_hits = baseline_hits = 0
    for user_id in train_views.keys() & test_views.keys():
        unviewed_items = [
            item for item in popular_items if item not in train_views[user_id]
        ]
        baseline_hits += not test_views[user_id].isdisjoint(unviewed_items[:5])
        model_hits += not test_views[user_id].isdisjoint(recs_by_user[user_id])
    assert model_hits > baseline_hits


def test_recommendations_rank_neighbours_first_and_fall_back_to_popularity(
    spark, either_size
):
    items_by_user = {1: "ab", 2: "a", 3: "c", 4: "c", 5: "c", 6: "dx"}
    views = [
        (user_id, timestamp_at(minute), "view", f"/item/{item}?from=list")
        for user_id, items in items_by_user.items()
        for minute, item in enumerate(items)
    ]
    null_ts_views = [(7, None, "view", f"/item/{item}") for item in "abcd"]
    site_pages = [(f"/item/{item}", "item", None) for item in "abcde"]
    events_df = make_archived_events(
        spark, *views, *null_ts_views, (None, timestamp_at(), "view", "/item/e")
    )
    result_df = recommendations.recommend(
        events_df, frame(spark, site_pages, TABLE_SCHEMAS["site_pages"]), 2
    )
    recs_by_user = group_by_key(
        (user_id, path[-1]) for user_id, _, path in collect_sorted_rows(result_df)
    )
    expected = {1: "cd", 2: "bc", 3: "ab", 4: "ab", 5: "ab", 6: "ca"}
    assert {
        user_id: "".join(items) for user_id, items in recs_by_user.items()
    } == expected
