"""Tests for windows, sessions and joins on late and out-of-order events. Each run is a restart."""

from pathlib import Path

import pytest

from streamlens.functions.clock import DAY
from streamlens.sinks.folders import SnapshotTable
from streamlens.streaming import estimates, joins, users, windows
from streamlens.streaming.replay import CrashOnce
from tests.support import (
    RecordingStore,
    timestamp_at,
    expect_crash,
    make_event,
    collect_sorted_rows,
    corrupt_parquet_rows,
)


def count_state_rows(job) -> int:
    [state] = (
        state for query in job.queries for state in query.lastProgress.stateOperators
    )
    return state.numRowsTotal


def view(user, minute, url="/item/a"):
    return make_event(user, timestamp_at(minute), "view", url)


def click(user, minute, url="/item/a"):
    return make_event(user, timestamp_at(minute), "click", url)


def test_very_late_event_updates_only_its_window(topic):
    counts = RecordingStore()
    topic.send(
        make_event(time=timestamp_at(59), duration=5),
        make_event(time=timestamp_at(days=400), duration=None),
    )
    topic.run(windows.start_action_windows, counts)
    topic.send(make_event(time=timestamp_at(0), duration=-2), make_event(time=None))
    topic.run(windows.start_action_windows, counts)
    assert counts.batches == [
        [
            (timestamp_at(0), timestamp_at(60), "click", 1, 5),
            (timestamp_at(days=400), timestamp_at(60, days=400), "click", 1, 0),
        ],
        [(timestamp_at(0), timestamp_at(60), "click", 2, 3)],
    ]


@pytest.mark.parametrize(
    "start_job, action, open_windows",
    [
        (windows.start_action_windows, click, 1),
        (windows.start_rolling_clicks, click, 2),
        (windows.start_hourly_page_views, view, 1),
        (windows.start_busy_minutes, click, 1),
    ],
)
def test_side_output_bounds_state_size(topic, table, start_job, action, open_windows):
    counts = table("counts")
    side_output = table("untimely")
    topic.send(*[action(1, 0)] * 10, action(1, 9000), time=timestamp_at(0))
    topic.run(start_job, counts, untimely=side_output)
    topic.send(action(1, 0), time=timestamp_at(60))
    topic.send(action(1, 600), action(1, 1), time=timestamp_at(600))
    job = topic.run(start_job, counts, untimely=side_output)
    [count_col] = (name for name in counts.read().columns if name.endswith("_count"))
    assert max(collect_sorted_rows(counts.read(), count_col)) == (11,)
    assert collect_sorted_rows(side_output.read(), "event_ts") == [
        (timestamp_at(1),),
        (timestamp_at(9000),),
    ]
    assert count_state_rows(job) == open_windows


@pytest.mark.parametrize(
    "start_job",
    [
        windows.start_action_windows,
        windows.start_closed_page_windows,
        users.start_finished_sessions,
    ],
)
def test_lagging_partition_events_are_counted_or_routed_to_side_output(
    topic, table, start_job
):
    counts = table("counts")
    side_output = table("untimely")
    lagging_minutes = [5, *range(415, 500, 5)]
    for minutes in ([0, 600], [601], lagging_minutes, [900]):
        topic.send(*(click(minute, minute) for minute in minutes))
        topic.run(start_job, counts, untimely=side_output)
    start_col = next(name for name in counts.read().columns if name.endswith("_start"))
    aggregated_count = sum(
        n
        for start_ts, n in collect_sorted_rows(counts.read(), start_col, "event_count")
        if start_ts < timestamp_at(900)
    )
    late_rows = collect_sorted_rows(side_output.read(), "event_ts", "reason")
    assert late_rows[0] == (timestamp_at(5), "late") and len(late_rows) < len(
        lagging_minutes
    )
    assert aggregated_count + len(late_rows) == 3 + len(lagging_minutes)


@pytest.mark.parametrize(
    "start_job", [joins.start_view_click_pairs, joins.start_unanswered_views]
)
def test_joins_route_late_events_to_side_output(topic, table, start_job):
    for batch in (
        [click(1, 6), click(2, 600)],
        [click(2, 601)],
        [view(1, 5), view(2, 599)],
    ):
        topic.send(*batch)
        topic.run(start_job, table("found"), untimely=table("untimely"))
    topic.send(view(3, 0), time=timestamp_at(602))
    topic.run(start_job, table("found"), untimely=table("untimely"))
    assert collect_sorted_rows(table("untimely").read(), "user_id", "reason") == [
        (1, "late"),
        (3, "untimely"),
    ]
    assert set(collect_sorted_rows(table("found").read(), "user_id")) <= {(2,)}


def test_incompatible_sink_leaves_no_active_queries(spark, topic, table):
    with pytest.raises(ValueError, match="keyed by"):
        topic.start(windows.start_action_windows, table("both"), untimely=table("both"))
    assert spark.streams.active == []


def test_closed_window_is_appended_and_evicted_from_state(topic, table):
    counts = table("counts")
    side_output = table("untimely")

    def run():
        return topic.run(windows.start_closed_page_windows, counts, side_output)

    topic.send(
        view(1, 0), make_event(time=timestamp_at() + 2 * DAY), time=timestamp_at(0)
    )
    topic.send(view(1, 129), time=timestamp_at(69))
    run()
    assert counts.read().isEmpty()
    topic.send(click(1, 9), click(1, 8), time=timestamp_at(69))
    topic.send(view(1, 130))
    job = run()
    assert collect_sorted_rows(counts.read()) == [(timestamp_at(0), "/item/a", 2, 1)]
    assert collect_sorted_rows(side_output.read(), "event_ts") == [
        (timestamp_at(8),),
        (timestamp_at(days=2),),
    ]
    assert count_state_rows(job) == 2


def test_late_event_merges_two_sessions(topic, table):
    fragments = table("fragments")

    def run_and_collect_sessions(*events):
        topic.send(*events)
        topic.run(users.start_session_fragments, fragments)
        return collect_sorted_rows(users.sessions(fragments.read()))

    separate_sessions = run_and_collect_sessions(
        view(1, 0), click(1, 60), view(None, 30)
    )
    assert separate_sessions == [
        (1, timestamp_at(0), timestamp_at(30), 1, 0),
        (1, timestamp_at(60), timestamp_at(90), 1, 1),
    ]
    merged_sessions = run_and_collect_sessions(view(1, 30), view(1, 90.01))
    assert merged_sessions == [
        (1, timestamp_at(0), timestamp_at(90), 3, 1),
        (1, timestamp_at(90.01), timestamp_at(120.01), 1, 0),
    ]


def test_finished_session_spans_restart_and_is_emitted_once(topic, table):
    finished_sessions = table("finished")
    side_output = table("untimely")
    for batch in [[view(1, 0)], [click(1, 30), view(2, 200)]]:
        topic.send(*batch)
        job = topic.run(users.start_finished_sessions, finished_sessions, side_output)
    assert collect_sorted_rows(finished_sessions.read()) == [
        (1, timestamp_at(0), timestamp_at(60), 2, 1)
    ]
    assert count_state_rows(job) == 1


def test_out_of_order_view_does_not_overwrite_last_page(topic):
    activity = RecordingStore()
    for batch in [
        [view(1, 5, "/new"), click(2, 0)],
        [view(1, -1, "/old"), click(1, 9)],
    ]:
        topic.send(*batch)
        topic.run(users.start_user_activity, activity)
    assert activity.batches == [
        [
            (1, timestamp_at(5), timestamp_at(5), 1, 0, "/new"),
            (2, timestamp_at(0), timestamp_at(0), 1, 1, None),
        ],
        [(1, timestamp_at(-1), timestamp_at(9), 2, 1, "/new")],
    ]


def test_late_click_merges_two_alerts(topic, table):
    busy_minutes = table("minutes")

    def run_and_collect_alerts(*click_minutes):
        topic.send(*(click(1, minute) for minute in click_minutes))
        topic.run(windows.start_busy_minutes, busy_minutes, min_clicks=2)
        return collect_sorted_rows(windows.burst_alerts(busy_minutes.read()))

    assert run_and_collect_alerts(0, 0, 1, 2, 2, 2.5) == [
        (1, timestamp_at(0), timestamp_at(1), 2, 2),
        (1, timestamp_at(2), timestamp_at(3), 3, 3),
    ]
    assert run_and_collect_alerts(1.5) == [(1, timestamp_at(0), timestamp_at(3), 7, 3)]


def test_view_click_join_matches_in_any_arrival_order_and_evicts_state(topic, table):
    pairs = table("pairs")
    first_batch = [click(1, 15), view(2, 5), view(3, 5), view(4, 5)]
    second_batch = [
        view(1, 5),
        click(2, 5),
        click(3, 15.01),
        click(4, 6, "/item/b"),
        view(9, 600),
    ]
    for batch in (first_batch, second_batch):
        topic.send(*batch)
        job = topic.run(joins.start_view_click_pairs, pairs)
    assert collect_sorted_rows(pairs.read()) == [
        (1, "/item/a", timestamp_at(5), timestamp_at(15)),
        (2, "/item/a", timestamp_at(5), timestamp_at(5)),
    ]
    assert count_state_rows(job) == 1


def test_unmatched_view_is_emitted_only_after_join_window_expires(spark, topic, table):
    unmatched_views = CrashOnce(table("unanswered"), batch_number=2)

    def run_and_collect_user_ids(arrival_minute, *events):
        topic.send(*events, time=timestamp_at(arrival_minute))
        topic.run(joins.start_unanswered_views, unmatched_views)
        return [
            user_id
            for (user_id,) in collect_sorted_rows(unmatched_views.read(), "user_id")
        ]

    assert run_and_collect_user_ids(0, view(1, 0), view(2, 0), click(3, 25)) == []
    assert run_and_collect_user_ids(70, click(1, 10)) == []
    with expect_crash():
        run_and_collect_user_ids(71, view(4, 71))
    assert run_and_collect_user_ids(72, view(3, 15)) == [2]
    for _ in range(2):
        joins.flush_unmatched_views(spark, unmatched_views, topic.checkpoint)
    assert collect_sorted_rows(unmatched_views.read(), "user_id") == [(2,), (4,)]


def test_batch_reads_pending_views_only_once(topic, table):
    topic.send(view(1, 0), view(2, 0), click(3, 25), time=timestamp_at(0))
    topic.run(joins.start_unanswered_views, table("unanswered"))
    state_files = list(Path(topic.checkpoint).glob("waiting/commit=*/*.parquet"))

    class CorruptingSink:
        """The first sink written in a batch. Corrupts the state files to detect a second read."""

        def open(self, layout):
            return lambda df, batch: [
                corrupt_parquet_rows(file) for file in state_files
            ]

    topic.send(click(1, 10), view(3, 20), time=timestamp_at(60))
    topic.send(view(4, 200))
    topic.run(
        joins.start_unanswered_views, table("unanswered"), untimely=CorruptingSink()
    )
    assert state_files and collect_sorted_rows(
        table("unanswered").read(), "user_id"
    ) == [(2,)]


def test_invalid_rows_do_not_advance_watermark_or_drop_views(
    spark, topic, table, either_size
):
    unmatched_views = table("unanswered")
    side_output = table("untimely")

    def run_and_collect_user_ids():
        topic.run(joins.start_unanswered_views, unmatched_views, untimely=side_output)
        return [
            user_id
            for (user_id,) in collect_sorted_rows(unmatched_views.read(), "user_id")
        ]

    # The malformed payloads are synthetic.
    topic.send(None, "{", view(None, 900), make_event(5, None, "view", "/item/a"))
    assert run_and_collect_user_ids() == []
    topic.send(*topic.send(view(1, 100), view(2, 100), view(3, 100), click(3, 101)))
    assert run_and_collect_user_ids() == []
    topic.send(view(6, 100), time=timestamp_at(900))
    topic.send(view(7, 40), time=timestamp_at(100))
    assert run_and_collect_user_ids() == []
    topic.send(click(2, 110), time=timestamp_at(170))
    topic.send(view(4, 171))
    assert run_and_collect_user_ids() == [1, 1]
    topic.send()
    assert run_and_collect_user_ids() == [1, 1]
    joins.flush_unmatched_views(spark, unmatched_views, topic.checkpoint)
    assert collect_sorted_rows(unmatched_views.read(), "user_id") == [(1,), (1,), (4,)]
    reasons = collect_sorted_rows(side_output.read(), "user_id", "reason")
    assert reasons == [(5, "untimely"), (6, "untimely"), (7, "late")]


def test_url_summary_is_bounded_and_retains_heavy_hitter(topic, table):
    summary = table("summary", SnapshotTable)
    for batch in range(3):
        rare_events = (make_event(url=f"/{batch}/{n}") for n in range(20))
        topic.send(*rare_events, *[make_event(url="/heavy")] * 10, make_event(url=None))
        topic.run(estimates.start_url_summary, summary, counters=9)
    assert summary.read().count() <= 10
    [(url, clicks, total_clicks)] = collect_sorted_rows(
        estimates.heavy_urls(summary.read(), 0.1)
    )
    assert (url, total_clicks) == ("/heavy", 90) and 30 - 9 <= clicks <= 30
