"""Micro-batch tests for click counting and ingestion. Each run restarts from the checkpoint.

The corrupted payloads are synthetic.
"""

import inspect
import json
import os
import re
from datetime import date

import pytest
from streamlens.storage import Location
from streamlens.streaming import lake, landing
from streamlens.streaming.job import AVAILABLE_NOW
from streamlens.streaming.replay import CrashOnce, PlannedCrash
from tests.support import (
    BASE_TIME,
    RecordingStore,
    timestamp_at,
    expect_crash,
    make_event,
    sort_rows,
    collect_sorted_rows,
    count_stages_run,
)


def test_fanout_completes_batch_after_crash_between_sinks(topic, table):
    sinks = (
        CrashOnce(table("clicks"), batch_number=0),
        table("others"),
        table("rejected"),
    )
    topic.send(make_event(), make_event(action="view"), "{")
    with expect_crash():
        topic.run(landing.start_click_fanout, *sinks)
    assert [sink.read().count() for sink in sinks] == [1, 0, 0]
    topic.run(landing.start_click_fanout, *sinks)
    assert [collect_sorted_rows(sink.read(), "msg_offset") for sink in sinks] == [
        [(0,)],
        [(1,)],
        [(2,)],
    ]


def test_fanout_writes_sibling_tables_in_single_stage(spark, topic, table):
    sinks = table("clicks"), table("others"), table("rejected")
    topic.send(make_event(), make_event(action="view"), "{")
    assert count_stages_run(spark, topic.run(landing.start_click_fanout, *sinks)) == 1
    assert [collect_sorted_rows(sink.read(), "msg_offset") for sink in sinks] == [
        [(0,)],
        [(1,)],
        [(2,)],
    ]


@pytest.mark.parametrize("last", ["rejected", "elsewhere/rejected"])
def test_fanout_preserves_duplicates_and_nulls_for_any_table_location(
    spark, topic, table, last
):
    clicks, others, rejected = sinks = table("clicks"), table("others"), table(last)
    sent_records = topic.send(make_event(user=None), None, "", make_event(action=None))
    topic.send(*sent_records)
    topic.run(landing.start_click_fanout, *sinks)
    topic.send()
    topic.run(landing.start_click_fanout, *sinks)

    assert collect_sorted_rows(clicks.read()) == [(*sent_records[0], "click", 0)] * 2
    assert collect_sorted_rows(rejected.read()) == sort_rows(
        [(*row, None, 0) for row in sent_records[1:]] * 2
    )
    assert others.read().isEmpty() and spark.read.parquet(others.folder.path).isEmpty()
    assert [len(sink.live_paths()) for sink in sinks] == [2, 2, 2]


@pytest.mark.parametrize("failing", range(3))
def test_fanout_resumes_without_rereading_batch(spark, topic, table, tmp_path, failing):
    sinks = [table("clicks"), table("others"), table("rejected")]
    sinks[failing] = CrashOnce(sinks[failing], batch_number=0)
    topic.send(make_event(), make_event(action="view"), "{")
    with expect_crash():
        topic.run(landing.start_click_fanout, *sinks)
    assert sum(sink.read().count() for sink in sinks) == failing + 1
    assert count_stages_run(spark, topic.run(landing.start_click_fanout, *sinks)) == 0
    assert [collect_sorted_rows(sink.read(), "msg_offset") for sink in sinks] == [
        [(0,)],
        [(1,)],
        [(2,)],
    ]
    assert not list(tmp_path.glob("*/_drafts/*"))


def test_fanout_rewrites_partially_staged_batch(topic, table, tmp_path, monkeypatch):
    sinks = (table("clicks"), table("others"), table("rejected"))
    original_rename = Location.rename

    def rename_or_crash(source, target):
        if "/others/_drafts/" in target.path:
            raise PlannedCrash("only the first draft is in place")
        original_rename(source, target)

    topic.send(make_event(), make_event(action="view"), "{")
    with monkeypatch.context() as patch, expect_crash():
        patch.setattr(Location, "rename", rename_or_crash)
        topic.run(landing.start_click_fanout, *sinks)
    assert [sink.read().count() for sink in sinks] == [0, 0, 0]
    topic.run(landing.start_click_fanout, *sinks)
    assert [collect_sorted_rows(sink.read(), "msg_offset") for sink in sinks] == [
        [(0,)],
        [(1,)],
        [(2,)],
    ]
    assert not list(tmp_path.glob("*/_drafts/*"))


def test_fanout_tables_are_auto_compacted(topic, table, monkeypatch):
    monkeypatch.setattr("streamlens.sinks.folders.COMMITS_PER_CHECK", 3)
    sinks = table("clicks"), table("others"), table("rejected")
    for _ in range(3):
        topic.send(make_event())
        topic.run(landing.start_click_fanout, *sinks)
    assert [len(sink.live_paths()) for sink in sinks] == [1, 1, 1]
    assert collect_sorted_rows(sinks[0].read(), "msg_offset", "batch_id") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_fanout_supports_non_file_sink(topic, table):
    clicks = table("clicks")
    others = RecordingStore()
    rejected = table("rejected")
    sent_records = topic.send(make_event(), make_event(action="view"), "{")
    topic.run(landing.start_click_fanout, clicks, CrashOnce(others, None), rejected)
    assert others.batches == [[(*sent_records[1], "view", 0)]]
    assert [
        collect_sorted_rows(sink.read(), "msg_offset") for sink in (clicks, rejected)
    ] == [[(0,)], [(2,)]]


def test_deduplicates_reformatted_events_after_crash(topic, table):
    deduplicated = CrashOnce(table("unique"), batch_number=0)
    missing_timestamp = table("timeless")
    topic.send(make_event(None), make_event(None), make_event(1, time=None))
    with expect_crash():
        topic.run(landing.start_click_dedup, deduplicated, missing_timestamp)
    duplicate_event = {
        **make_event(None, time="2025-03-03T01:00:00+01:00"),
        "retry": True,
    }
    topic.send(duplicate_event, make_event(2), time=timestamp_at(days=30))
    topic.run(landing.start_click_dedup, deduplicated, missing_timestamp)
    assert collect_sorted_rows(deduplicated.read(), "user_id", "event_ts") == [
        (2, BASE_TIME),
        (None, BASE_TIME),
    ]
    assert collect_sorted_rows(missing_timestamp.read(), "msg_offset") == [(2,)]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_lake_partitions_by_date_and_quarantines_invalid_messages(
    spark, topic, tmp_path, file_format
):
    lake_dir = tmp_path / "lake"
    read_args = spark, str(lake_dir), file_format
    for batch in [
        [make_event(1, timestamp_at(days=-3)), b"\xff"],
        [make_event(2, time=None), {}],
    ]:
        topic.send(*batch, time=BASE_TIME)
        topic.run(lake.start_click_lake, str(lake_dir), file_format=file_format)
    ingested_rows = collect_sorted_rows(
        lake.read_lake_events(*read_args), "user_id", "event_date"
    )
    assert ingested_rows == [(1, date(2025, 2, 28)), (2, date(2025, 3, 3))]
    assert len(list(lake_dir.glob("table=events/event_date=*"))) == 2
    assert collect_sorted_rows(lake.read_lake_quarantine(*read_args), "msg_value") == [
        (b"{}",),
        (b"\xff",),
    ]


def test_ingests_each_log_file_once_regardless_of_age(spark, table, tmp_path):
    log_dir = tmp_path / "logs"
    events = table("events")
    quarantine = table("quarantine")
    log_dir.mkdir()
    click = json.dumps(make_event())
    checkpoint = str(tmp_path / "checkpoint")
    for name, text in [
        ("new.log", f"{click}\n\n[{click}]\n{click}"),
        ("old.log", f"{click}\r\n"),
    ]:
        (log_dir / name).write_text(text)
        if name == "old.log":
            os.utime(log_dir / name, (1e9, 1e9))
        landing.start_log_ingest(
            spark, str(log_dir), events, quarantine, checkpoint, AVAILABLE_NOW
        ).await_termination()
    report_df = landing.ingest_report(events.read(), quarantine.read())
    assert collect_sorted_rows(report_df, "line_count", "loaded", "rejected") == [
        (1, 1, 0),
        (4, 2, 2),
    ]
    assert collect_sorted_rows(quarantine.read(), "line") == [("",), (f"[{click}]",)]
