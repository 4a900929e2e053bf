"""Tests for batch write jobs: output, failure recovery and idempotency.

The corrupted payloads are synthetic.
"""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, expr, sha1, when

from streamlens.batch import (
    catch_up,
    erasure,
    index_upkeep,
    lake_upkeep,
    publishing,
    validation,
)
from streamlens.operators.payloads import parse_profile_records
from streamlens.schemas import DOCUMENT_FIELDS
from streamlens.sinks.base import Batch, write_batch
from streamlens.sources.indexes import FolderIndexes
from streamlens.sources.tables import TABLE_SCHEMAS
from streamlens.streaming.replay import CrashOnce, PlannedCrash
from tests.support import (
    BASE_TIME,
    timestamp_at,
    make_event,
    frame,
    make_kafka_record,
    messages,
    sort_rows,
    make_people_response,
    make_person,
    collect_sorted_rows,
    corrupt_parquet_rows,
)


def test_catch_up_resumes_same_offset_range_after_crash(spark, table):
    commits = table("commits")
    intents = table("intents")
    results = CrashOnce(table("results"), batch_number=1)
    commits_df = frame(
        spark, [("reader", "feed", 0, 0, 1, BASE_TIME)], TABLE_SCHEMAS["offset_commits"]
    )
    write_batch(commits, commits_df, Batch("captured"))

    with pytest.raises(PlannedCrash):
        catch_up.catch_up(
            messages(spark, make_event(1), make_event(2)), commits, intents, results
        )
    assert collect_sorted_rows(commits.read(), "end_offset") == [(1,)]

    extended_df = messages(spark, make_event(1), make_event(2), make_event(3))
    outcomes = [
        catch_up.catch_up(extended_df, commits, intents, results) for _ in range(3)
    ]
    assert outcomes == [True, True, False]
    assert collect_sorted_rows(results.read()) == [("reader", 2, 1), ("reader", 3, 1)]
    assert collect_sorted_rows(commits.read(), "batch_id", "end_offset") == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]


def test_retried_merge_reports_original_outcomes(spark, table):
    initial_response = make_people_response(
        make_person("same", "Oslo"), make_person("moved", "Oslo"), make_person("silent")
    )
    documents_df = parse_profile_records(messages(spark, initial_response)).select(
        *DOCUMENT_FIELDS
    )
    write_batch(table("index"), documents_df, Batch("restore"), keys=["email"])
    index = CrashOnce(table("index"), batch_number=0)
    quarantine = table("quarantine")
    updates_df = messages(
        spark,
        make_people_response(
            make_person("same", "Oslo"), make_person("moved"), make_person("new"), None
        ),
    )

    def merge():
        return index_upkeep.merge_profiles(
            updates_df, index, table("journal"), quarantine, Batch("merge")
        )

    with pytest.raises(PlannedCrash):
        merge()
    assert collect_sorted_rows(merge(), "email", "city", "outcome") == [
        ("moved", None, "updated"),
        ("new", None, "inserted"),
        ("same", "Oslo", "unchanged"),
        ("silent", None, "untouched"),
    ]
    assert collect_sorted_rows(quarantine.read(), "record_no") == [(3,)]


def test_restored_index_omits_all_null_fields(spark, tmp_path):
    indexes = FolderIndexes(spark, str(tmp_path))
    documents = [("full", "a", "Oslo"), ("full", "b", None), ("bare", "a", None)]
    dump_df = frame(spark, documents, "index_name STRING, email STRING, city STRING")
    index_upkeep.restore_indexes(dump_df, indexes, Batch("restore"))
    fields = {name: indexes.index(name).read().columns for name in indexes.names()}
    assert fields == {"bare": ["email"], "full": ["email", "city"]}


def test_weekly_load_upserts_only_changed_keys(spark, table):
    views = [
        (0, timestamp_at(), timestamp_at()),
        (1, timestamp_at(days=1), timestamp_at(days=1)),
        (2, timestamp_at(), timestamp_at(days=7)),
    ]
    rows = [
        (n, 1, event_ts, "/a?b", "view", 0, received_ts)
        for n, event_ts, received_ts in views
    ]
    events_df = frame(spark, rows, TABLE_SCHEMAS["click_archive"])
    totals = table("totals")
    first_week, second_week = lake_upkeep.list_received_weeks(events_df)
    for week in (first_week, second_week, first_week, second_week):
        lake_upkeep.merge_weekly_load(events_df, week, totals)
    updated_row = (date(2025, 3, 3), "/a", 2, 0, 2, second_week)
    assert collect_sorted_rows(totals.read()) == [
        updated_row,
        (date(2025, 3, 4), "/a", 1, 0, 1, first_week),
    ]
    assert collect_sorted_rows(totals.read_batch(Batch("week-2025-03-10"))) == [
        updated_row
    ]


def test_compaction_preserves_source_and_splits_large_partition(
    spark, tmp_path, as_if_large
):
    source_path = str(tmp_path / "old")
    target_path = str(tmp_path / "new")
    day = when(col("id") >= 20, "large").when(col("id") >= 10, "small")
    df = spark.range(9000).select(
        sha1(expr("string(id)")).alias("text"), day.alias("day")
    )
    df.union(df.limit(30)).repartition(8).write.partitionBy("day").parquet(source_path)

    lake_upkeep.compact(
        spark.read.parquet(source_path), "day", target_path, file_bytes=50_000
    )
    compacted_df = spark.read.parquet(target_path)
    file_counts = dict(
        collect_sorted_rows(
            lake_upkeep.compute_partition_file_stats(compacted_df, "day"),
            "day",
            "files",
        )
    )
    assert 1 < file_counts.pop("large") < 8 and file_counts == {"small": 1, None: 1}
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(df)
    assert spark.read.parquet(source_path).count() == 9030


def test_validation_routes_each_message_to_exactly_one_sink(spark, table):
    valid = table("valid")
    quarantine = table("quarantine")
    valid_record = make_kafka_record(make_event(), 0)
    truncated_record = make_kafka_record(b'{"action": "click"', 1)
    input_df = messages(
        spark,
        valid_record,
        valid_record,
        truncated_record,
        truncated_record,
        b'{"user_id":"4","action":"click"}',
    )
    validation.validate_clicks(input_df, valid, quarantine, Batch("validation"))
    assert collect_sorted_rows(valid.read(), "msg_offset", "user_id") == [(0, 1)]
    assert collect_sorted_rows(quarantine.read(), "reason", "counted", "msg_value") == [
        ("bad_user_id", True, b'{"user_id":"4","action":"click"}'),
        ("unreadable", False, b'{"action": "click"'),
    ]


def test_weekly_load_prunes_unaffected_date_partitions(spark, table, tmp_path):
    views = [
        (0, timestamp_at(), timestamp_at()),
        (1, timestamp_at(days=1), timestamp_at(days=1)),
        (2, timestamp_at(), timestamp_at(days=7)),
    ]
    rows = [
        (n, 1, event_ts, "/a", "view", 0, received_ts)
        for n, event_ts, received_ts in views
    ]
    events_df = frame(spark, rows, TABLE_SCHEMAS["click_archive"])
    totals = table("totals")
    first_week, second_week = lake_upkeep.list_received_weeks(events_df)
    lake_upkeep.merge_weekly_load(events_df, first_week, totals)
    (unaffected_file,) = tmp_path.rglob("event_date=2025-03-04/*.parquet")
    unaffected_file.write_text("corrupted for the test")
    lake_upkeep.merge_weekly_load(events_df, second_week, totals)
    assert collect_sorted_rows(
        totals.read().filter("event_date = '2025-03-03'"), "view_count"
    ) == [(2,)]


def test_skips_offsets_between_requested_ranges(spark, topic, tmp_path, monkeypatch):
    for _ in range(3):
        topic.send(*(make_event(user) for user in range(100)))
    corrupt_parquet_rows(topic.folder / "100.parquet")
    request_rows = [
        (1, 0, None, 2),
        (2, 0, 1, 3),
        (3, 0, 3, 4),
        (4, 0, 299, None),
        (5, 0, 150, 120),
    ]
    requests_df = frame(
        spark, [*request_rows, (6, 7, None, None)], TABLE_SCHEMAS["replay_requests"]
    )
    backfill_df = catch_up.backfill(requests_df, topic.source.read("feed"))
    assert collect_sorted_rows(backfill_df, "msg_offset") == [
        (0,),
        (1,),
        (1,),
        (2,),
        (3,),
        (299,),
    ]

    monkeypatch.setattr(publishing, "RANGES_PER_READ", 1)
    for _ in range(2):
        endpoints = topic.source, "feed", topic.source, "retries"
        publishing.redeliver(
            requests_df, *endpoints, "first", str(tmp_path / "progress")
        )
    redelivered_df = topic.source.read("retries").select(
        "msg_offset", publishing.origin("msg_offset")
    )
    assert sorted(redelivered_df.collect()) == list(enumerate([0, 1, 2, 3, 299]))


def test_redelivers_many_ranges_in_single_pass(
    spark, topic, tmp_path, monkeypatch, either_size
):
    stored_offsets = [
        (partition, offset)
        for partition in (0, 1)
        for offset in range(200)
        if offset % 11
    ]
    topic.send(
        *(
            make_kafka_record("", offset, partition)
            for partition, offset in stored_offsets * 2
        )
    )
    ranges = [(0, start, start + 7) for start in range(0, 200, 20)]
    ranges += [
        (1, None, 3),
        (1, 60, 130),
        (1, 64, 128),
        (1, 131, 133),
        (1, 190, None),
        (5, 0, 9),
    ]
    request_rows = [(request_id, *request) for request_id, request in enumerate(ranges)]
    requests_df = frame(spark, request_rows, TABLE_SCHEMAS["replay_requests"])
    monkeypatch.setattr(publishing, "RANGES_PER_READ", 4)
    for _ in range(2):
        endpoints = topic.source, "feed", topic.source, "retries"
        publishing.redeliver(
            requests_df, *endpoints, "first", str(tmp_path / "progress")
        )

    def get_expected_offsets(partition):
        spans = [
            range(start or 0, end or 200)
            for partition_id, start, end in ranges
            if partition_id == partition
        ]
        return [
            offset
            for partition_id, offset in stored_offsets
            if partition_id == partition and any(offset in span for span in spans)
        ]

    redelivered_df = topic.source.read("retries")
    assert collect_sorted_rows(
        redelivered_df, "partition_id", "msg_offset", publishing.origin("msg_offset")
    ) == [
        (partition, *offsets)
        for partition in (0, 1)
        for offsets in enumerate(get_expected_offsets(partition))
    ]
    assert len(list(topic.folder.parent.glob("retries/commit=*"))) == 1


def test_range_join_skips_files_in_many_large_offset_gaps(spark, topic):
    start_offsets = range(0, 400_000, 10_000)
    for start in start_offsets:
        topic.send(make_kafka_record("", start))
        topic.send(make_kafka_record("", start + 5_000))
        corrupt_parquet_rows(topic.folder / f"{topic.sent - 1}.parquet")
    schema = "partition_id BIGINT, start_offset BIGINT, end_offset BIGINT"
    ranges_df = frame(spark, [(0, start, start + 1) for start in start_offsets], schema)
    [read] = topic.source.plan_reads("feed", ranges_df, per_read=16)
    assert collect_sorted_rows(read(), "msg_offset") == [*zip(start_offsets)]


def test_downsampling_keeps_recent_and_last_daily_snapshots(spark, table, tmp_path):
    documents = [
        ("a", 9, 1, timestamp_at(hours=1)),
        ("b", 1, 2, timestamp_at(hours=2)),
        ("c", 1, 3, timestamp_at(hours=25)),
        ("e", None, 4, timestamp_at(hours=26)),
        ("d", None, 4, timestamp_at(hours=26)),
        ("f", 1, 5, timestamp_at(hours=27)),
        ("g", 1, 6, timestamp_at(hours=27)),
    ]
    index = table("index")
    write_batch(
        index,
        frame(spark, documents, TABLE_SCHEMAS["click_snapshots"]),
        Batch("restore"),
    )
    for _ in range(2):
        assert index_upkeep.downsample_snapshots(index, timedelta(hours=2)) == []
        on_disk_df = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
        assert (
            collect_sorted_rows(index.read(), "doc_id")
            == collect_sorted_rows(on_disk_df, "doc_id")
            == [*zip("bcdg")]
        )


def test_erasure_hard_deletes_rows_and_rewrites_only_matching_indexes(spark, tmp_path):
    account_schema = "user_id BIGINT, email STRING"
    erased_accounts_df = frame(
        spark,
        [(1, " Gone@example.com"), (2, "shared@example.com"), (3, "")],
        account_schema,
    )
    retained_accounts_df = frame(spark, [(4, "SHARED@example.com")], account_schema)
    erased_rows = [
        ("mixed", 1, "gone@EXAMPLE.com "),
        ("emptied", 2, "gone@example.com"),
    ]
    retained_rows = [("clean", 4, "shared@example.com"), *[("mixed", None, "")] * 2]
    stores = {
        name: FolderIndexes(spark, str(tmp_path / name)) for name in ("lake", "people")
    }
    dump_df = frame(
        spark, erased_rows + retained_rows, f"index_name STRING, {account_schema}"
    )
    for store in stores.values():
        store.load(dump_df, ["clean", "emptied", "mixed"], Batch("restore"))
    unaffected_files = set(tmp_path.glob("*/*clean/*/*.parquet"))

    def erase():
        by_user, by_email = ({name: store} for name, store in stores.items())
        return erasure.erase_accounts(
            erased_accounts_df, retained_accounts_df, by_user, by_email
        )

    first_result = erase()
    expected_counts = [("clean", 1, 0, 1), ("emptied", 1, 1, 0), ("mixed", 3, 1, 2)]
    assert collect_sorted_rows(first_result.report) == [
        (name, *counts) for name in stores for counts in expected_counts
    ]
    files = set(tmp_path.rglob("*.parquet"))
    assert first_result.leftovers == [] and len(unaffected_files & files) == 2
    assert collect_sorted_rows(spark.read.parquet(*map(str, files))) == sort_rows(
        row[1:] for row in retained_rows * 2
    )
    assert collect_sorted_rows(erase().report, "erased") == [(0,)] * 4
