"""Tests for the options and rows exchanged with the Kafka and Elasticsearch connectors.

These tests check the wiring only: Spark's ``load`` and ``save`` are mocked and no connector runs.
"""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from streamlens.operators.ranges import GREATEST, LEAST
from streamlens.operators.routing import RoundRobin
from streamlens.schemas import ENVELOPE
from streamlens.sinks.base import Batch, Layout
from streamlens.sinks.search import SearchIndex
from streamlens.sources.indexes import SearchIndexes
from streamlens.sources.topics import KafkaTopics
from tests.support import BASE_TIME, timestamp_at, frame, collect_sorted_rows

KAFKA_RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "timestampType INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)


@pytest.fixture
def serve(monkeypatch):
    """Mock ``load`` to return a given DataFrame, and expose the options of the latest call."""

    def mock_load(df):
        load_options = {}

        def load(reader, **options):
            load_options.clear()
            load_options.update(options)
            return df

        monkeypatch.setattr(DataFrameReader, "load", load)
        monkeypatch.setattr(DataStreamReader, "load", load)
        return load_options

    return mock_load


@pytest.fixture
def saves(monkeypatch):
    """Record the options and rows of each ``save``, adding the Spark partition ID as ``task``."""
    save_calls = []

    def save(writer, **options):
        save_calls.append(
            (options, writer._df.withColumn("task", spark_partition_id()).collect())
        )

    monkeypatch.setattr(DataFrameWriter, "save", save)
    return save_calls


def test_kafka_records_are_mapped_to_envelope_schema(spark, serve):
    headers = [{"key": "hop", "value": b"1"}, {"key": "hop", "value": b"2"}]
    records = [
        (b"k", b"v", "clicks", 2, 9, BASE_TIME, 0, record_headers)
        for record_headers in (headers, None)
    ]
    load_options = serve(frame(spark, records, KAFKA_RECORD_SCHEMA))
    topics = KafkaTopics(spark, "broker:9092", {"minPartitions": "64"})
    envelopes_df = topics.stream("clicks", "latest", "unused")
    assert envelopes_df.schema.simpleString() == ENVELOPE.simpleString()
    assert [tuple(row) for row in envelopes_df.collect()] == [
        (b"k", b"v", "clicks", 2, 9, BASE_TIME, 0, {"hop": "2"}),
        (b"k", b"v", "clicks", 2, 9, BASE_TIME, 0, None),
    ]
    assert load_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "includeHeaders": "true",
        "minPartitions": "64",
    }


def test_kafka_topic_wildcard_uses_subscribe_pattern(spark, serve):
    load_options = serve(frame(spark, [], KAFKA_RECORD_SCHEMA))
    KafkaTopics(spark, "broker:9092").read("shop.*,staff")
    topic_names = ["shop.eu", "shopping", "staff", "staff2"]
    matched = [
        name
        for name in topic_names
        if re.fullmatch(load_options["subscribePattern"], name)
    ]
    assert matched == ["shop.eu", "staff"] and "subscribe" not in load_options


def test_kafka_assigns_only_partitions_with_nonempty_ranges(spark, serve):
    load_options = serve(frame(spark, [], KAFKA_RECORD_SCHEMA))
    KafkaTopics(spark, "broker:9092").read(
        "clicks", {0: [(5, 8)], 1: [(4, 4)], 2: [(1, 3)]}
    )
    assert "subscribe" not in load_options and json.loads(load_options["assign"]) == {
        "clicks": [0, 2]
    }
    assert json.loads(load_options["startingOffsets"]) == {"clicks": {"0": 5, "2": 1}}
    assert json.loads(load_options["endingOffsets"]) == {"clicks": {"0": 8, "2": 3}}


def test_kafka_reads_only_requested_offsets_without_overlap(spark, monkeypatch):
    loaded_ranges = []

    def load(reader, startingOffsets, endingOffsets, **options):
        starts, ends = (
            json.loads(bounds)["clicks"] for bounds in (startingOffsets, endingOffsets)
        )
        loaded_ranges.append(
            {
                int(partition): (starts[partition], ends[partition])
                for partition in starts
            }
        )
        return frame(spark, [], KAFKA_RECORD_SCHEMA)

    monkeypatch.setattr(DataFrameReader, "load", load)
    ranges = {0: [(90, GREATEST), (5, 8), (7, 12), (30, 20)], 1: [(LEAST, 3)]}
    KafkaTopics(spark, "broker:9092").read("clicks", ranges)
    assert loaded_ranges == [{0: (5, 12), 1: (-2, 3)}, {0: (90, -1)}]


def test_kafka_paginates_offset_ranges(spark, monkeypatch):
    monkeypatch.setattr(KafkaTopics, "read", lambda topics, topic, ranges: ranges)
    schema = "partition_id BIGINT, start_offset BIGINT, end_offset BIGINT"
    ranges_df = frame(spark, [(1, 7, 9), (0, 5, 8), (1, 1, 3)], schema)
    reads = KafkaTopics(spark, "broker:9092").plan_reads(
        "clicks", ranges_df, per_read=2
    )
    assert [read() for read in reads] == [{0: [(5, 8)], 1: [(1, 3)]}, {1: [(7, 9)]}]


def test_kafka_balances_records_and_uses_one_producer_per_ordered_partition(
    spark, saves
):
    numbers_df = spark.range(0, 60, numPartitions=4).withColumn(
        "msg_value", expr("string(id)")
    )
    topics = KafkaTopics(spark, "broker:9092")
    topics.publish("numbers", numbers_df, Batch("any"))
    topics.publish("numbers", numbers_df, Batch("any"), RoundRobin(3, ["id"]))
    (options, unordered_rows), (_, ordered_rows) = saves
    assert (options["format"], options["topic"]) == ("kafka", "numbers")
    assert Counter(row.partition for row in unordered_rows) == {0: 20, 1: 20, 2: 20}
    for partition in range(3):
        partition_rows = [row for row in ordered_rows if row.partition == partition]
        assert [int(row.value) for row in partition_rows] == list(
            range(partition, 60, 3)
        )
        assert len({row.task for row in partition_rows}) == 1


def test_upsert_uses_key_as_document_id_and_writes_latest_version(spark, saves):
    df = frame(
        spark, [("a@example.com", 2), ("a@example.com", 1)], "email STRING, n INT"
    )
    upsert = SearchIndex(spark, "search:9200", "people").open(
        Layout(df.schema, ["email"], ["n"])
    )
    upsert(df, Batch("job"))
    [(options, [document])] = saves
    assert (document[options["es.mapping.id"]], document.n) == ("a@example.com", 2)
    assert (
        options["format"] == "org.elasticsearch.spark.sql"
        and options["mode"] == "append"
    )
    assert (options["es.nodes"], options["es.resource"]) == ("search:9200", "people")


def test_upsert_script_compares_versions_across_batches(spark, saves):
    earliest_ts = timestamp_at(days=-30_000)
    latest_ts = timestamp_at(microseconds=1)
    ascending_versions = [
        (None, 5),
        (earliest_ts, 5),
        (timestamp_at(), -1),
        (timestamp_at(), 9),
        (timestamp_at(), 10),
        (latest_ts, 0),
    ]
    index = SearchIndex(spark, "search:9200", "people")
    schema = StructType.fromDDL("email STRING, time TIMESTAMP, n INT")
    upsert = index.open(Layout(schema, ["email"], ["time", "n"]))
    for batch_id, version in enumerate(ascending_versions):
        upsert(
            frame(spark, [("a@example.com", *version)], schema), Batch("job", batch_id)
        )
    written_versions = [document.document_version for _, [document] in saves]
    options = saves[0][0]
    assert written_versions == sorted(set(written_versions))
    assert options["es.write.operation"] == "upsert"
    assert options["es.update.script.params"].split(",") == [
        f"{name}:{name}" for name in (*schema.names, "document_version")
    ]
    version_check = "ctx._source.document_version.compareTo(params.document_version) > 0) { ctx.op = 'noop'"
    assert version_check in options["es.update.script.inline"]


def test_append_gives_duplicate_rows_unique_ids_stable_across_retries(spark, saves):
    df = frame(
        spark, [(1, {"a": "b"})] * 3 + [(None, None)], "n INT, tags MAP<STRING, STRING>"
    )
    append = SearchIndex(spark, "search:9200", "log").open(Layout(df.schema))
    for batch_id, num_partitions in [(0, 1), (0, 3), (1, 1)]:
        append(df.repartition(num_partitions), Batch("job", batch_id))
    first, retry, second = (
        {row.document_id: row.n for row in rows} for _, rows in saves
    )
    assert len(first) == 4 and first == retry and not first.keys() & second.keys()


def test_append_reuses_document_ids_only_on_retry(spark, saves):
    df = frame(spark, [(1,), (None,)], "user_id INT")
    append = SearchIndex(spark, "search:9200", "log").open(
        Layout(df.schema, row_id=["user_id"])
    )
    for batch_id in (0, 0, 1):
        append(df, Batch("job", batch_id))
    first, retry, second = ({row.document_id for row in rows} for _, rows in saves)
    assert len(first) == 2 and first == retry and not first & second


def test_index_pattern_scan_includes_source_index_name(spark, serve):
    schema = "email STRING, _metadata MAP<STRING, STRING>"
    load_options = serve(frame(spark, [("a", {"_index": "people-1"})], schema))
    fields = StructType.fromDDL("email STRING, city STRING")
    documents_df = SearchIndexes(spark, "search:9200").scan("people*", fields)
    assert collect_sorted_rows(documents_df) == [("people-1", "a", None)]
    assert (load_options["es.resource"], load_options["es.read.metadata"]) == (
        "people*",
        "true",
    )
