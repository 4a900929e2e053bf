"""Tests for micro-batching and restart behavior when replaying a capture."""

import pytest

from streamlens.schemas import ENVELOPE
from streamlens.session import SHUFFLE_PARTITIONS, session_settings
from streamlens.sources.parquet import ParquetSource
from streamlens.sources.tables import table_source
from streamlens.streaming import joins, users, windows
from streamlens.streaming.job import Job
from streamlens.streaming.replay import CrashOnce, Replay, make_feed_starter, sized_for
from tests.support import (
    STATE_ROW_TRACKING_CONF,
    RecordingStore,
    timestamp_at,
    make_event,
    make_kafka_record,
)

DAYS = [4, 0, 1, 1, 9, 0]


@pytest.fixture
def replay(spark, topic):
    """Return a replay factory that copies offsets to a store from one file of messages arriving on ``DAYS``."""
    topic.send(
        *(
            make_kafka_record("", offset, time=timestamp_at(days=day))
            for offset, day in enumerate(DAYS)
        )
    )
    capture = ParquetSource(spark, str(topic.folder / "0.parquet"), ENVELOPE)

    def start_copy(feed, store, checkpoint, trigger):
        job = Job(checkpoint, trigger)
        return job.append("copy", job.follow(feed).select("msg_offset"), store)

    return lambda store: Replay(capture, make_feed_starter(start_copy, store))


def offsets(store):
    return [[offset for (offset,) in batch] for batch in store.batches]


def test_each_restart_reads_only_new_messages(replay):
    store = RecordingStore()
    replay(store).with_restart(timestamp_at(days=5), timestamp_at(days=1))
    assert offsets(store) == [[1, 5], [0, 2, 3], [4]]


def test_restarts_midway_by_default(spark, replay):
    store = RecordingStore()
    original_conf = spark.conf.getAll
    replay(store).with_restart()
    assert offsets(store) == [[1, 2, 3, 5], [0, 4]]
    assert spark.conf.getAll == original_conf


def test_batches_by_day_and_retries_failed_batch(replay):
    store = RecordingStore()
    replay(CrashOnce(store, batch_number=1)).day_by_day()
    assert offsets(store) == [[1, 5], [2, 3], [2, 3], [0], [4]]


def test_chronological_batches_are_bounded_by_time_and_size(replay, monkeypatch):
    time_bounded_store = RecordingStore()
    size_bounded_store = RecordingStore()
    replay(time_bounded_store).in_clock_order(restart=True)
    assert offsets(time_bounded_store) == [[1, 2, 3, 5], [0], [4]]
    monkeypatch.setattr("streamlens.streaming.replay._BATCH_BYTES_PER_CORE", 100)
    replay(size_bounded_store).in_clock_order()
    assert offsets(size_bounded_store) == [[1, 5], [2, 3], [0], [4]]


@pytest.mark.parametrize(
    "start_job",
    [
        joins.start_view_click_pairs,
        joins.start_unanswered_views,
        windows.start_closed_page_windows,
        users.start_finished_sessions,
    ],
)
def test_peak_state_does_not_grow_with_capture_size(spark, topic, table, start_job):
    def measure_peak_state_rows(days):
        events = [
            make_event(hour, timestamp_at(hours=hour), action, "/item/a")
            for hour in reversed(range(24 * days))
            for action in ("view", "click")
        ]
        capture = ParquetSource(
            spark, str(topic.folder / f"{topic.sent}.parquet"), ENVELOPE
        )
        topic.send(*events)
        starter = make_feed_starter(
            start_job, table(f"found-{days}"), untimely=table("untimely")
        )
        jobs = []

        def start_and_record_job(*args):
            jobs.append(starter(*args))
            return jobs[-1]

        replay = Replay(capture, start_and_record_job)
        with session_settings(spark, STATE_ROW_TRACKING_CONF):
            replay.in_clock_order()
        (query,) = jobs[0].queries
        if state_operators := [
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]:
            return max(operator.numRowsTotal for operator in state_operators)
        return spark.read.parquet(f"{replay.checkpoint}/waiting").count()

    assert (
        0
        < measure_peak_state_rows(days=8)
        <= measure_peak_state_rows(days=4)
        < 2 * 24 * 4
    )


def test_replay_sets_shuffle_partitions_unless_configured(spark, topic):
    with session_settings(spark, {SHUFFLE_PARTITIONS: "7"}):
        with sized_for(ParquetSource(spark, str(topic.folder), ENVELOPE)):
            assert spark.conf.get(SHUFFLE_PARTITIONS) == "7"
        spark.conf.unset(SHUFFLE_PARTITIONS)
        with sized_for(ParquetSource(spark, str(topic.folder), ENVELOPE)):
            assert spark.conf.get(SHUFFLE_PARTITIONS) == "2"


def test_replay_sets_max_partition_bytes_unless_configured(spark, topic):
    capture = ParquetSource(spark, str(topic.folder), ENVELOPE)
    conf_key = "spark.sql.files.maxPartitionBytes"
    with sized_for(capture):
        assert spark.conf.get(conf_key) == str(16 << 20)
    assert spark.conf.get(conf_key, None) is None
    with session_settings(spark, {conf_key: "1g"}), sized_for(capture):
        assert spark.conf.get(conf_key) == "1g"


def test_batch_can_override_session_settings_during_replay(replay):
    class ConfOverridingStore(RecordingStore):
        def open(self, layout):
            record_batch = super().open(layout)

            def write(df, batch):
                with session_settings(
                    df.sparkSession, {"spark.sql.shuffle.partitions": "1"}
                ):
                    record_batch(df, batch)

            return write

    store = ConfOverridingStore()
    replay(store).in_one_run()
    assert offsets(store) == [[0, 1, 2, 3, 4, 5]]


def test_missing_capture_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="click_messages"):
        table_source(spark, str(tmp_path), "click_messages")
