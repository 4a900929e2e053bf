"""Tests for calling an API and publishing its responses. Services are stubbed and use no network."""

import io
import json
import time
import urllib.error
import urllib.request
import urllib.response

import pytest

from streamlens.batch.publishing import DeliveryError, origin, publish_lines
from streamlens.sinks.base import Batch
from streamlens.sources.http import FetchPolicy, fetch, http_get
from streamlens.sources.parquet import ParquetSource
from streamlens.sources.topics import FolderTopics
from streamlens.streaming.flows import run_lines_to_totals, start_service_to_directory
from streamlens.streaming.ingestion import polling_requests, start_api_poller
from streamlens.streaming.job import AS_SOON_AS_POSSIBLE, AVAILABLE_NOW
from streamlens.streaming.replay import PlannedCrash
from tests.support import (
    expect_crash,
    make_event,
    frame,
    make_people_response,
    make_person,
    collect_sorted_rows,
)

NO_BACKOFF_POLICY = FetchPolicy(tasks=2, backoff_s=0)
REQUESTS_SCHEMA = "request_id BIGINT, endpoint STRING"


def test_fetch_retries_only_transient_failures(spark):
    def fake_transport(request, call_no, timeout_s):
        status = request["endpoint"].split()[call_no - 1]
        if status == "silence":
            raise TimeoutError("no answer")
        return int(status), f"call {call_no}"

    status_sequences = [
        "200",
        "silence 429 204",
        "503 404 200",
        "500 599 502 200",
        "429 429 silence",
    ]
    responses_df = fetch(
        frame(spark, enumerate(status_sequences), REQUESTS_SCHEMA),
        NO_BACKOFF_POLICY,
        fake_transport,
    )
    assert collect_sorted_rows(
        responses_df, "request_id", "calls", "status_code", "body", "outcome", "error"
    ) == [
        (0, 1, 200, "call 1", "ok", None),
        (1, 3, 204, "call 3", "ok", None),
        (2, 2, 404, "call 2", "refused", None),
        (3, 3, 502, "call 3", "gave_up", None),
        (4, 3, None, None, "gave_up", "TimeoutError('no answer')"),
    ]


def test_http_get_returns_full_body_for_success_and_error_responses(monkeypatch):
    body = "é" * 100_000

    def fake_urlopen(url, timeout):
        if url.endswith("busy"):
            raise urllib.error.HTTPError(
                url, 503, "busy", {}, io.BytesIO(b"later \xff")
            )
        return urllib.response.addinfourl(io.BytesIO(body.encode()), {}, url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get({"endpoint": "https://service.example/"}, 1, 5) == (200, body)
    assert http_get({"endpoint": "https://service.example/busy"}, 1, 5) == (
        503,
        "later �",
    )
    with pytest.raises(ValueError, match="not an HTTP address"):
        http_get({"endpoint": "file:///local/file"}, 1, 5)


def test_poller_does_not_refetch_after_publish_failure(spark, tmp_path, table):
    class FailingTopics:
        def publish(self, *args):
            raise PlannedCrash

    queue_path = str(tmp_path / "queue")
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    frame(spark, [(1, "200"), (2, "404")], REQUESTS_SCHEMA).write.parquet(queue_path)

    def run_poller(target_topics, body):
        start_api_poller(
            ParquetSource(spark, queue_path, REQUESTS_SCHEMA).stream(),
            target_topics,
            "answers",
            table("calls"),
            str(tmp_path / "checkpoint"),
            AVAILABLE_NOW,
            policy=NO_BACKOFF_POLICY,
            transport=lambda request, call_no, timeout_s: (
                int(request["endpoint"]),
                body,
            ),
        ).await_termination()

    with expect_crash():
        run_poller(FailingTopics(), "first answer")
    run_poller(topics, "second answer")
    published_df = topics.read("answers").select(origin("request_id"), "msg_value")
    assert collect_sorted_rows(published_df) == [(1, b"first answer")]
    assert collect_sorted_rows(table("calls").read(), "request_id", "outcome") == [
        (1, "ok"),
        (2, "refused"),
    ]


def test_poller_calls_endpoints_round_robin(spark, tmp_path, table):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    with start_api_poller(
        polling_requests(spark, ["one", "two"], per_second=2),
        topics,
        "answers",
        table("calls"),
        str(tmp_path / "checkpoint"),
        AS_SOON_AS_POSSIBLE,
        policy=NO_BACKOFF_POLICY,
        transport=lambda request, call_no, timeout_s: (200, request["endpoint"]),
    ):
        deadline = time.monotonic() + 90
        while topics.read("answers").count() < 8 and time.monotonic() < deadline:
            time.sleep(0.5)
    published_rows = collect_sorted_rows(
        topics.read("answers").select(origin("request_id"), "msg_value")
    )
    assert published_rows[:8] == list(enumerate([b"one", b"two"] * 4))


def test_flow_fails_if_topic_contains_unexpected_messages(spark, tmp_path, table):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    lines_df = frame(spark, [(1, "{}")], "line_no INT, line_text STRING")
    publish_lines(lines_df, topics, "lines", Batch("stranger"))
    with pytest.raises(DeliveryError, match="holds 2"):
        run_lines_to_totals(
            lines_df, topics, "lines", table("totals"), str(tmp_path / "checkpoint")
        )


def test_lines_to_totals_is_idempotent_per_delivery(spark, tmp_path, table):
    topics = FolderTopics(spark, str(tmp_path / "topics"))

    def ingest_and_get_totals(user_id, delivery_id=None):
        lines_df = frame(
            spark,
            [(1, json.dumps(make_event(user_id)))],
            "line_no INT, line_text STRING",
        )
        checkpoint = str(tmp_path / "checkpoint")
        return collect_sorted_rows(
            run_lines_to_totals(
                lines_df, topics, "t", table("sums"), checkpoint, delivery_id
            )
        )

    assert ingest_and_get_totals(1) == [(1, 1)]
    assert ingest_and_get_totals(2) == ingest_and_get_totals(1) == [(1, 1), (2, 1)]
    assert (
        ingest_and_get_totals(1, "tuesday")
        == ingest_and_get_totals(1, "tuesday")
        == [(1, 2), (2, 1)]
    )


def test_service_to_directory_resumes_after_restart(spark, tmp_path, table):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    queue_path = str(tmp_path / "requests")
    index, unpublished, quarantine = map(table, ["index", "unpublished", "quarantine"])
    responses = [
        (200, json.dumps(make_people_response(make_person(email))))
        for email in ("a", None, "b")
    ] + [(404, "")]

    def start_job():
        return start_service_to_directory(
            "https://service.example/api",
            topics,
            "profiles",
            index,
            unpublished,
            quarantine,
            str(tmp_path / "checkpoint"),
            AS_SOON_AS_POSSIBLE,
            requests=ParquetSource(spark, queue_path, "request_id BIGINT").stream(),
            policy=NO_BACKOFF_POLICY,
            transport=lambda request, call_no, timeout_s: responses[
                request["request_id"]
            ],
        )

    for start_id, expected_doc_count in [(0, 1), (2, 2)]:
        with start_job() as job:
            spark.range(start_id, start_id + 2, 1, 1).toDF("request_id").write.parquet(
                queue_path, "append"
            )
            job.process_available()
            assert index.read().count() == expected_doc_count
    assert spark.streams.active == []
    assert (topics.read("profiles").count(), quarantine.read().count()) == (3, 1)
    assert collect_sorted_rows(unpublished.read(), "endpoint") == [
        ("https://service.example/api",)
    ]
