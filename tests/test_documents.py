"""Tests for indexing click events and profile records. All test data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from streamlens.sources.topics import Feed
from streamlens.streaming import documents
from tests.support import (
    TopicHarness,
    RecordingStore,
    make_event,
    make_people_response,
    make_person,
    collect_sorted_rows,
    count_stages_run,
)


class TaskRecorder(RecordingStore):
    """Sink that records each document ID with the partition ID of the task writing it."""

    def open(self, layout):
        record_batch = super().open(layout)
        task_col = spark_partition_id().alias("task")
        return lambda df, batch: record_batch(df.select("doc_id", task_col), batch)


def test_large_batch_is_repartitioned_across_tasks(spark, topic, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "_DOCUMENTS_PER_TASK", 50, raising=False)
    topic.send(*topic.send(*(make_event(user) for user in range(300)), ""))
    profile_topic = TopicHarness(spark, tmp_path / "profiles")
    profile_topic.send(make_people_response(make_person("a"), None))
    index = TaskRecorder()
    quarantine = RecordingStore()
    profile_feed = Feed(profile_topic.source, "feed", "earliest")
    topic.run(documents.start_document_index, profile_feed, index, quarantine)

    [indexed_rows], [rejected_rows] = index.batches, quarantine.batches
    assert (
        len(indexed_rows) == len(dict(indexed_rows)) == 302 and len(rejected_rows) == 1
    )
    assert max(Counter(task for _, task in indexed_rows).values()) <= 50


@pytest.fixture
def index_batch(spark, topic, table, tmp_path):
    """Publish each click and profile message twice, then index them in a single batch."""
    profile_topic = TopicHarness(spark, tmp_path / "profiles")
    profile_feed = Feed(profile_topic.source, "feed", "earliest")

    def run(click_values, profile_values):
        topic.send(*topic.send(*click_values))
        profile_topic.send(*profile_topic.send(*profile_values))
        return topic.run(
            documents.start_document_index,
            profile_feed,
            table("index"),
            table("quarantine"),
        )

    return run


def test_batch_is_parsed_and_counted_in_single_stage(spark, index_batch):
    job = index_batch([make_event(), ""], [make_people_response(make_person("a"))])
    # One parse stage, plus a shuffle stage and a write stage for each of the two sinks.
    assert count_stages_run(spark, job) == 5


def test_duplicate_null_and_empty_messages_are_written_once(table, index_batch):
    # The malformed payloads are synthetic.
    index_batch(
        [make_event(user=None), None, "{"],
        [make_people_response(make_person(None), None), make_people_response(), None],
    )
    expected_ids = ["click:feed:0:0:0", "profile:feed:0:0:0", "profile:feed:0:0:1"]
    assert collect_sorted_rows(table("index").read(), "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]
    assert collect_sorted_rows(
        table("quarantine").read(), "feed", "msg_offset", "msg_value"
    ) == [
        ("click", 1, None),
        ("click", 2, b"{"),
        ("profile", 1, None),
        ("profile", 2, None),
    ]


def test_empty_batch_writes_no_rows(table, index_batch):
    index_batch([], [])
    assert len(table("index").live_paths()) == 1
    assert table("index").read().isEmpty() and table("quarantine").read().isEmpty()
