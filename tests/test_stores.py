"""Tests for folder-backed tables, indexes and topics, the console sink and scratch storage."""

import uuid
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, sha2, spark_partition_id, when

from streamlens.operators.routing import RoundRobin
from streamlens.sinks import folders
from streamlens.sinks.base import Batch, Layout, write_batch
from streamlens.sinks.console import print_batch
from streamlens.sinks.folders import FolderTable, SnapshotTable
from streamlens.sources.indexes import FolderIndexes
from streamlens.sources.topics import Feed, FolderTopics
from streamlens.storage import materialize, shared_storage_root, short_lived_scratch
from streamlens.streaming.job import AVAILABLE_NOW, Job
from tests.support import frame, get_physical_plan, collect_sorted_rows

FIRST, SECOND, THIRD = (Batch("writer", number) for number in range(3))


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, values, "id INT, label STRING")


def test_batch_writes_are_idempotent_per_writer(table, rows):
    log = table("log")
    for batch in (FIRST, FIRST, Batch("successor", 0)):
        write_batch(log, rows((1, batch.writer)), batch)
    assert collect_sorted_rows(log.read()) == [(1, "successor"), (1, "writer")]
    assert collect_sorted_rows(log.read_batch(FIRST)) == [(1, "writer")]


def test_upsert_replaces_whole_rows(table, rows):
    index = table("index")
    write_batch(index, rows((1, "old"), (2, "kept"), (None, "old")), FIRST, keys=["id"])
    write_batch(index, rows((1, None), (None, "new")), SECOND, keys=["id"])
    assert collect_sorted_rows(index.read()) == [(1, None), (2, "kept"), (None, "new")]


def test_upsert_ignores_stale_versions_after_compaction(table, rows):
    index = table("index")
    upsert = index.open(Layout(rows().schema, keys=["id"], version=["label"]))
    upsert(rows((1, "v2"), (1, "v3"), (2, "v1")), FIRST)
    upsert(rows((3, "v1")), SECOND)
    index.compact()
    upsert(rows((1, "v1"), (2, "v2")), THIRD)
    assert upsert(rows((3, "v9")), SECOND) is False
    assert collect_sorted_rows(index.read()) == [(1, "v3"), (2, "v2"), (3, "v1")]
    assert [Path(folder).is_dir() for folder in index.superseded()] == [True, True]


def test_keyed_table_auto_compacts_when_changes_exceed_base_size(
    spark, table, monkeypatch
):
    monkeypatch.setattr(folders, "COMMITS_PER_CHECK", 2)
    index = table("index")

    def upsert_and_count_superseded(batch_number, num_keys):
        changes_df = spark.range(num_keys, numPartitions=1).withColumn(
            "batch", lit(batch_number)
        )
        write_batch(index, changes_df, Batch("writer", batch_number), keys=["id"])
        return len(index.superseded())

    assert [
        upsert_and_count_superseded(*args) for args in enumerate([5000, 1, 5000, 2])
    ] == [0, 0, 0, 4]
    assert collect_sorted_rows(index.read().groupBy("batch").count()) == [
        (2, 4998),
        (3, 2),
    ]


@pytest.mark.parametrize(
    "kind, keys", [(FolderTable, []), (FolderTable, ["id"]), (SnapshotTable, [])]
)
def test_commit_folder_count_stays_bounded_and_retries_stay_idempotent(
    spark, tmp_path, rows, monkeypatch, kind, keys
):
    monkeypatch.setattr(folders, "COMMITS_PER_CHECK", 4)
    store = kind(spark, str(tmp_path), retention=timedelta(0))
    max_folder_count = 0
    write = store.open(Layout(rows().schema, keys))
    input_rows = [(n % 7, str(n)) for n in range(32)]
    for batch_number, row in enumerate(input_rows):
        write(rows(row), Batch("writer", batch_number))
        max_folder_count = max(max_folder_count, len(list(tmp_path.glob("commit=*"))))
    assert max_folder_count <= 7
    assert write(rows((0, "again")), Batch("writer", 31)) is False
    assert collect_sorted_rows(store.read_batch(Batch("writer", 31))) == input_rows[-1:]
    assert (
        kind is SnapshotTable
        or store.holds(FIRST)
        and not store.holds(Batch("successor"))
    )
    expected_count = 1 if kind is SnapshotTable else 7 if keys else 32
    assert collect_sorted_rows(store.read()) == sorted(input_rows[-expected_count:])


def test_superseded_commits_from_another_application_are_listed_but_not_deleted(
    table, rows, monkeypatch
):
    log = table("log")
    write_batch(log, rows((1, "theirs")), FIRST)
    monkeypatch.setattr(folders, "_own_commits", {})
    write_batch(log, rows((2, "ours")), SECOND)
    log.rewrite(log.read().filter("id = 2"))
    (superseded_path,) = log.superseded()
    assert superseded_path.endswith("writer_0") and Path(superseded_path).is_dir()
    assert collect_sorted_rows(log.read()) == [(2, "ours")] and log.holds(SECOND)


def test_failed_write_leaves_table_unchanged(table, rows):
    index = table("index")
    write_batch(index, rows((1, "old")), FIRST, keys=["id"])
    label = when(col("id") == 2, raise_error("disk full")).otherwise("new")
    failing_df = rows((1, ""), (2, "")).repartition("id").withColumn("label", label)
    with pytest.raises(SparkRuntimeException, match="disk full"):
        write_batch(index, failing_df, SECOND, keys=["id"])
    assert collect_sorted_rows(index.read()) == [(1, "old")] and not index.holds(SECOND)


def test_rejects_mismatched_keys_or_table_type(table, rows):
    view = table("view", SnapshotTable)
    write_batch(view, rows((1, "old")), FIRST)
    write_batch(view, rows((2, "new")), SECOND)
    assert collect_sorted_rows(view.read()) == [(2, "new")]
    with pytest.raises(ValueError, match="keyed by"):
        write_batch(view, rows(), THIRD, keys=["id"])
    with pytest.raises(ValueError, match="snapshot table"):
        table("view").compact()
    with pytest.raises(FileNotFoundError):
        table("missing").read()


def test_pattern_scan_reads_matching_indexes_with_different_schemas(
    spark, tmp_path, rows
):
    indexes = FolderIndexes(spark, str(tmp_path))
    write_batch(indexes.index("logs"), rows((1, "a")), FIRST)
    write_batch(indexes.index("logs/[old]"), rows((2, "b")).drop("label"), FIRST)
    write_batch(indexes.index("Logs"), rows((3, "c")), FIRST)
    result_df = indexes.scan("logs*", rows().schema)
    assert collect_sorted_rows(result_df) == [("logs", 1, "a"), ("logs/[old]", 2, None)]
    assert collect_sorted_rows(indexes.scan("log.", rows().schema)) == []


def test_multiple_keyed_indexes_are_read_in_one_scan(spark, tmp_path, rows):
    indexes = FolderIndexes(spark, str(tmp_path))
    names = ["", "a b+c", "é~%2F*", "1", "x=y:z"]
    documents = [(name, 1, "old") for name in names]
    documents_df = frame(spark, documents, "index_name STRING, id INT, label STRING")
    indexes.load(documents_df, names, FIRST, keys=["id"])
    write_batch(indexes.index("1"), rows((1, "new")), SECOND, keys=["id"])
    result_df = indexes.scan("*", rows().schema)
    assert collect_sorted_rows(result_df) == sorted(
        (name, 1, "new" if name == "1" else "old") for name in names
    )
    assert get_physical_plan(result_df).count("ReadSchema") == 1
    assert len(indexes.scan("a*", rows().schema).inputFiles()) == 1


def test_offsets_are_contiguous_across_batches_and_readable_by_range(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path))
    for batch, letters in [
        (FIRST, "abcd"),
        (SECOND, "e"),
        (SECOND, "e"),
        (THIRD, "fgh"),
    ]:
        values_df = frame(spark, [(letter,) for letter in letters], "msg_value STRING")
        topics.publish("letters", values_df, batch, RoundRobin(3, ["msg_value"]))
    stored_rows = collect_sorted_rows(
        topics.read("letters"), "msg_offset", "partition_id", "msg_value"
    )
    assert stored_rows == [
        (*divmod(n, 3), letter.encode()) for n, letter in enumerate("abcdefgh")
    ]

    range_df = topics.read("letters", {0: [(1, 2)], 1: [(2, 99), (1, 3)], 2: [(1, 1)]})
    assert collect_sorted_rows(range_df, "msg_value") == [(b"d",), (b"e",), (b"h",)]
    assert "GreaterThanOrEqual(msg_offset,1)" in get_physical_plan(range_df)
    assert topics.read("unknown").isEmpty()


def test_wildcard_matches_topics_in_batch_and_streaming_reads(spark, tmp_path, table):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    for name in ("shop_eu", "shop_us", "staff", "tests"):
        topics.publish(name, frame(spark, [("hello",)], "msg_value STRING"), FIRST)
    job = Job(str(tmp_path / "checkpoint"), AVAILABLE_NOW)
    stream_df = job.follow(Feed(topics, "shop_*,staff", "earliest"))
    job.append("copy", stream_df, table("copy")).await_termination()
    for result_df in (topics.read("shop_*,staff"), table("copy").read()):
        assert collect_sorted_rows(result_df, "topic") == [
            ("shop_eu",),
            ("shop_us",),
            ("staff",),
        ]


def test_feed_rejects_invalid_starting_offsets(spark, tmp_path):
    with pytest.raises(ValueError, match="latest"):
        Feed(FolderTopics(spark, str(tmp_path)), "feed", "newest")


def test_console_prints_all_rows_untruncated_by_default(rows, capsys):
    labels = [uuid.uuid4().hex * 3 for _ in range(30)]
    batch_df = rows(*enumerate(labels), (None, None))
    print_batch(batch_df, SECOND)
    output = capsys.readouterr().out
    assert (
        "Batch 1" in output
        and "NULL" in output
        and all(label in output for label in labels)
    )
    print_batch(batch_df, SECOND, max_rows=3)
    output = capsys.readouterr().out
    assert sum(label in output for label in labels) == 3


def test_short_lived_scratch_deletes_materialized_data_on_exit(spark):
    with short_lived_scratch(spark) as folder:
        files = materialize(spark.range(3)).inputFiles()
        assert folder.path.startswith(shared_storage_root(spark))
        assert files and all(Path(folder.path).name in file for file in files)
    assert not folder.exists()
    assert materialize(spark.range(3)).count() == 3


def test_cluster_never_falls_back_to_local_storage():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        shared_storage_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_storage_root(make_cluster_session({}))


@pytest.mark.parametrize("by_pattern", [False, True])
def test_merge_parallelism_scales_with_keyed_table_size(
    spark, tmp_path, monkeypatch, by_pattern
):
    monkeypatch.setattr(folders, "_BYTES_PER_MERGE", 64 << 10, raising=False)
    indexes = FolderIndexes(spark, str(tmp_path))
    for batch in (FIRST, SECOND):
        label = sha2(col("id").cast("string"), 256).alias("label")
        batch_df = spark.range(8_000).select(
            "id", label, lit(batch.number).alias("batch")
        )
        write_batch(indexes.index("large"), batch_df, batch, keys=["id"])
    merged_df = (
        indexes.scan("*", batch_df.schema)
        if by_pattern
        else indexes.index("large").read()
    )
    assert collect_sorted_rows(merged_df, "id", "batch") == [
        (key, 1) for key in range(8_000)
    ]
    partition_counts_df = merged_df.groupBy(spark_partition_id()).count()
    assert max(collect_sorted_rows(partition_counts_df, "count")) < (1_000,)
