"""Tests for reports, using small synthetic datasets and hand-computed expected results."""

from datetime import date

import pytest

from streamlens.plans.catalog import PLANS
from tests.support import (
    timestamp_at,
    make_kafka_record,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs the named plan on the given tables and collects sorted rows."""
    return lambda name, **tables: collect_sorted_rows(
        PLANS[name](spark, write_tables(tmp_path, tables))
    )


def make_user_journeys(*steps_by_user):
    """Build archived events from (user_id, {minute: path}). Basket adds are clicks; the rest are views."""
    steps = [
        (user_id, *step)
        for user_id, user_steps in steps_by_user
        for step in user_steps.items()
    ]
    return [
        (
            n,
            user_id,
            timestamp_at(minute),
            path,
            "click" if path == "/basket/add" else "view",
            0,
            timestamp_at(minute),
        )
        for n, (user_id, minute, path) in enumerate(steps)
    ]


def test_funnel_counts_only_in_order_same_day_stages(report):
    events = make_user_journeys(
        (1, {0: "/start", 1: "/item/a?x", 2: "/basket/add", 3: "/checkout"}),
        (2, {0: "/start", 1: "/basket/add", 2: "/item/a", 3: "/checkout"}),
        (3, {0: "/item/a", 1: "/start"}),
        (4, {1438: "/start", 1439: "/item/a", 1440: "/basket/add"}),
    )
    assert report("basket_funnel", click_archive=events * 2) == [
        (date(2025, 3, 3), 4, 3, 1, 1)
    ]


def test_basket_add_is_attributed_to_last_item_viewed_within_30_minutes(report):
    events = make_user_journeys(
        (
            1,
            {
                0: "/item/b",
                1: "/item/a",
                2: "/basket/add",
                31: "/basket/add",
                32: "/basket/add",
            },
        ),
        (2, {0: "/item/b", 1: "/basket/add"}),
        (None, {0: "/item/a", 1: "/basket/add"}),
    )
    pages = [("/item/a", "item", "toys")]
    assert report("basket_attribution", click_archive=events * 2, site_pages=pages) == [
        ("/item/a", "toys", 2, 1),
        ("/item/b", None, 1, 1),
        (None, None, 2, 1),
    ]


def test_basket_is_abandoned_without_later_checkout_in_same_session(report):
    events = make_user_journeys(
        (1, {0: "/basket/add", 30: "/checkout"}),
        (2, {0: "/basket/add", 31: "/checkout"}),
        (3, {0: "/checkout", 5: "/basket/add", 9: "/help"}),
    )
    assert report("abandoned_baskets", click_archive=events) == [
        (2, timestamp_at(0), timestamp_at(0), timestamp_at(0)),
        (3, timestamp_at(0), timestamp_at(5), timestamp_at(9)),
    ]


def test_backlog_uses_latest_commit_and_handles_offset_gaps(report):
    partition_offsets = [(0, 10), (0, 11), (0, 15), (0, 15), (1, 3)]
    clicks = [
        make_kafka_record("", offset, partition, timestamp_at(offset))
        for partition, offset in partition_offsets
    ]
    commits = [
        ("job", "feed", 0, 1, 16, timestamp_at(20)),
        ("job", "feed", 0, 2, 11, timestamp_at(21)),
    ]
    assert report(
        "consumer_backlog", click_messages=clicks, offset_commits=commits
    ) == [
        ("job", "feed", 0, 11, 16, 5, 2, timestamp_at(11)),
        ("job", "feed", 1, None, 4, 1, 1, timestamp_at(3)),
    ]


def test_latency_is_measured_from_broker_timestamp_to_commit(report):
    clicks = [
        make_kafka_record("", offset, time=timestamp_at(minute))
        for offset, minute in enumerate([0, 2, 50, 99])
    ]
    commits = [
        ("job", "feed", 0, 0, 2, timestamp_at(3)),
        ("job", "feed", 0, 1, 3, timestamp_at(60)),
    ]
    assert report(
        "consumer_latency_hourly", click_messages=clicks, offset_commits=commits
    ) == [
        ("job", "feed", timestamp_at(0), 2, 120.0),
        ("job", "feed", timestamp_at(60), 1, 600.0),
    ]


def test_longer_trigger_intervals_give_fewer_batches_and_longer_waits(report):
    clicks = [
        make_kafka_record("abc", offset, time=timestamp_at(seconds=second))
        for offset, second in enumerate([0, 0, 3, 9])
    ]
    assert report("trigger_interval_report", click_messages=clicks)[:3] == [
        (1, 3, 4 / 3, 2, 6, 1.0),
        (5, 2, 2.0, 3, 9, 3.25),
        (10, 1, 4.0, 4, 12, 7.0),
    ]


def test_reports_only_keys_spanning_multiple_partitions(report):
    key_partitions = [(b"7", 0), (b"7", 0), (b"7", 1), (b"8", 2), (None, 0), (None, 1)]
    clicks = [
        make_kafka_record("", offset, partition, key=key)
        for offset, (key, partition) in enumerate(key_partitions)
    ]
    assert report("scattered_message_keys", click_messages=clicks) == [
        ("feed", "37", "7", 2, 3, 1)
    ]


def test_outage_requires_five_consecutive_failures(report):
    statuses = [200, *[500] * 4, 200, None, *[503] * 4, 200]
    responses = [
        (n, n, 1, "api", status, "{}", 1, timestamp_at(n))
        for n, status in enumerate(statuses)
    ]
    assert report("api_outages", api_responses=responses) == [
        ("api", timestamp_at(5), timestamp_at(11), timestamp_at(6), timestamp_at(10), 5)
    ]
