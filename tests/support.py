"""Test data builders and result comparison helpers. All people and events are synthetic."""

from __future__ import annotations

import contextlib
import io
import json
import math
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamlens.plans.sql import with_shared_ctes
from streamlens.schemas import ENVELOPE
from streamlens.session import session_settings
from streamlens.sources.tables import TABLE_SCHEMAS
from streamlens.sources.topics import Feed, FolderTopics
from streamlens.streaming.job import AVAILABLE_NOW

BASE_TIME = datetime(2025, 3, 3)
# Lets tests read a small job's state store row count from its progress report.
STATE_ROW_TRACKING_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
}


def timestamp_at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def make_event(
    user=1, time=BASE_TIME, action="click", url="/start", duration=0
) -> dict:
    timestamp = time.isoformat() if isinstance(time, datetime) else time
    return dict(
        user_id=user,
        timestamp=timestamp,
        page_url=url,
        action=action,
        duration_ms=duration,
    )


def make_person(email, city=None, **fields) -> dict:
    return {"email": email, "location": {"city": city}, **fields}


def make_people_response(*records) -> dict:
    return {"results": list(records)}


def make_kafka_record(
    value, offset=0, partition=0, time=BASE_TIME, topic="feed", key=None
) -> tuple:
    if isinstance(value, dict):
        value = json.dumps(value)
    if isinstance(value, str):
        value = value.encode()
    return key, value, topic, partition, offset, time, 0, None


def make_arrow_table(rows, schema: StructType | str) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as three Parquet files under ``folder``; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            pq.write_table(
                make_arrow_table(rows, schema),
                folder / f"{name}.parquet/{part}.parquet",
            )
    return str(folder)


def frame(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextlib.contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written, streamed or collected in the block."""
    plans, df_class = [], type(spark.range(0))
    explain = spark._jvm.PythonSQLUtils.explainString

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(explain(df._jdf.queryExecution(), "simple"))
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "collect", with_plan_capture(df_class.collect))
        for writer in ("write", "writeStream"):
            patch.setattr(
                df_class,
                writer,
                property(with_plan_capture(getattr(df_class, writer).fget)),
            )
        yield plans


def count_stages_run(spark: SparkSession, job) -> int:
    """Count the stages run by a single-query job's micro-batches since the job started."""
    (query,) = job.queries
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = map(
        tracker.getStageInfo,
        {stage_id for job_info in job_infos for stage_id in job_info.stageIds},
    )
    return sum(stage.numCompletedTasks > 0 for stage in stages if stage)


def corrupt_parquet_rows(path: Path) -> None:
    """Corrupt a Parquet file's rows but keep its statistics, so scans fail unless they skip it."""
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - 4 - footer_size)
        + content[-footer_size:]
    )
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def messages(spark: SparkSession, *values) -> DataFrame:
    """Build Kafka records with consecutive offsets in one partition; tuples are used as is."""
    rows = [
        v if isinstance(v, tuple) else make_kafka_record(v, offset)
        for offset, v in enumerate(values)
    ]
    return frame(spark, rows, ENVELOPE)


def make_archived_events(spark: SparkSession, *rows) -> DataFrame:
    """Build archived events from (user, time, action, url) tuples, assigning IDs in input order."""
    events = [
        (event_id, user, time, url, action, 0, time or BASE_TIME)
        for event_id, (user, time, action, url) in enumerate(rows)
    ]
    return frame(spark, events, TABLE_SCHEMAS["click_archive"])


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, with nulls last and floats compared after all other values."""

    def sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is None, type(value).__name__, value) for value in values]

    return sorted(map(tuple, rows), key=sort_key)


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*(columns or df.columns)).collect())


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            a == b
            or isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-9)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: Path | str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run ``statement`` in DuckDB on the tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def select(data_dir: Path | str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference the plans' shared CTEs."""
    return run_sql(data_dir, with_shared_ctes(query))[1]


def expect_crash():
    """Expect a streaming job to fail with an injected ``PlannedCrash``."""
    return pytest.raises(StreamingQueryException, match="PlannedCrash")


class RecordingStore:
    """A fake store that records the rows of each batch written to it."""

    def __init__(self) -> None:
        self.batches: list[list[tuple]] = []

    def open(self, layout):
        return lambda df, batch: self.batches.append(collect_sorted_rows(df))


class TopicHarness:
    """Test harness that publishes batches to a file-backed topic and runs one job against it."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = folder / "topics" / "feed"
        self.folder.mkdir(parents=True)
        self.source = FolderTopics(spark, str(self.folder.parent))
        self.checkpoint = str(folder / "checkpoint")
        self.sent = 0

    def send(self, *values, time=None) -> list[tuple]:
        """Publish the values atomically and return their Kafka records.

        Arrival time defaults to the event time unless ``time`` is given.
        """

        def get_arrival_time(value) -> datetime:
            timestamp = value.get("timestamp") if isinstance(value, dict) else None
            return time or (
                datetime.fromisoformat(timestamp) if timestamp else BASE_TIME
            )

        rows = [
            (
                value
                if isinstance(value, tuple)
                else make_kafka_record(value, offset, time=get_arrival_time(value))
            )
            for offset, value in enumerate(values, self.sent)
        ]
        staging_path = self.folder / f"_{self.sent}"
        pq.write_table(make_arrow_table(rows, ENVELOPE), staging_path)
        staging_path.rename(self.folder / f"{self.sent}.parquet")
        self.sent += len(rows)
        return rows

    def start(self, start_job, *args, start="earliest", **options):
        feed = Feed(self.source, "feed", start)
        with session_settings(self.spark, STATE_ROW_TRACKING_CONF):
            return start_job(feed, *args, checkpoint=self.checkpoint, **options)

    def run(self, start_job, *args, **options):
        """Start or resume the job and wait for it to process all records sent so far."""
        job = self.start(start_job, *args, trigger=AVAILABLE_NOW, **options)
        job.await_termination()
        return job
