"""Plain Parquet tables with idempotent batch writes.

Each batch is written to a staging directory, then renamed into the table as one ``commit=...``
partition. Readers never see a partial batch, a retry skips a batch that is already committed, and
write cost depends only on the batch size. Like a streaming checkpoint, a table requires a file
system with atomic renames and supports one writer at a time.

The writer compacts small commits and deletes superseded ones after a retention period, so the
number of directories stays bounded in long-running jobs. Only commits written by the current
application are deleted; use :meth:`FolderTable.superseded` to list the remaining ones.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from streamlens.operators.lookups import estimated_bytes
from streamlens.operators.ranking import latest_per_key
from streamlens.session import estimate_partition_count, session_settings
from streamlens.sinks.base import Batch, BatchWriter, Layout, Store
from streamlens.storage import Location

COMMIT = "commit"
# Number of commits between compaction checks.
COMMITS_PER_CHECK = 64
# How long to retain a superseded commit so that in-flight reads can finish.
RETENTION = timedelta(minutes=15)

_LAYOUT_FILE = "_layout.json"
# Compaction metadata: the last batch number covered for each writer.
_BATCHES_FILE = "_batches.json"
# Sorts after every writer name, so a compaction follows the commit with the same serial number.
_COMPACTED = "~compacted"
# Parquet bytes per merge task. The rows take many times more memory while being sorted.
_BYTES_PER_MERGE = 8 << 20
# Partition column holding the index of each row's target table in a multi-table write.
_PLACE = "_place"
# Default Parquet row group size, buffered per file. Split among a task's open output files.
_ROW_GROUP_BYTES = 128 << 20

# Paths of commits written by this application, mapped to when they were first seen as superseded.
_own_commits: dict[str, float | None] = {}


@dataclass(frozen=True, order=True)
class Commit:
    """A partition holding one batch, or a compaction of commits ``first`` through ``serial``."""

    serial: int
    label: str

    @classmethod
    def of(cls, batch: Batch, previous_commits: Sequence[Commit]) -> Commit:
        return cls(_next_serial(previous_commits), _batch_label(batch))

    @classmethod
    def compaction(cls, first: int, last: int) -> Commit:
        return cls(last, f"{_COMPACTED}-{last - first:010d}")

    @property
    def name(self) -> str:
        return f"{COMMIT}={self.serial:010d}_{self.label}"

    @property
    def is_compaction(self) -> bool:
        return self.label.startswith(_COMPACTED)

    @property
    def first(self) -> int:
        if not self.is_compaction:
            return self.serial
        return self.serial - int(self.label.partition("-")[2] or self.serial)

    def is_of(self, batch: Batch) -> bool:
        return self.label == _batch_label(batch)


def _batch_label(batch: Batch) -> str:
    if not re.fullmatch(r"[\w.-]+", batch.writer, re.ASCII):
        raise ValueError(
            f"{batch.writer!r} may only have letters, digits, '_', '.' and '-'"
        )
    return f"{batch.writer}_{batch.number}"


def _next_serial(commits: Sequence[Commit]) -> int:
    return commits[-1].serial + 1 if commits else 0


class CommitFolder:
    """A directory with one partition per commit."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def commits(self) -> list[Commit]:
        """List all commits, oldest first."""
        names = (
            name.removeprefix(f"{COMMIT}=") for name in self.folder.names(f"{COMMIT}=")
        )
        return [
            Commit(int(serial), label)
            for serial, label in (n.split("_", 1) for n in names)
        ]

    def path_of(self, commit: Commit) -> str:
        return f"{self.folder.path}/{commit.name}"

    def draft(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> Location:
        """Write ``rows`` to a new staging directory that is hidden from readers."""
        staging_dir = self.folder / f"_drafts/{uuid.uuid4().hex}"
        output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
        try:
            output_df.write.parquet(staging_dir.path, partitionBy=[*partition_by])
        except Exception:
            staging_dir.discard()
            raise
        return staging_dir

    def publish(self, staging_dir: Location, commit: Commit) -> None:
        staging_dir.rename(self.folder / commit.name)

    def read(self, schema: StructType, commits: Sequence[Commit]) -> DataFrame:
        """Read ``commits``, adding a ``commit`` column that sorts in write order."""
        return read_commits(self.folder, schema, list(map(self.path_of, commits)))


def read_commits(
    base_dir: Location, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read the commits at ``paths`` in one scan, discovering partitions under ``base_dir``."""
    schema = StructType([*schema.fields, StructField(COMMIT, StringType())])
    if not paths:
        return empty_dataframe(base_dir.spark, schema)
    reader = base_dir.spark.read.schema(schema).option("basePath", base_dir.path)
    return reader.parquet(*paths).select(*schema.names)


def read_latest_rows(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key across commits, scaling the partition count to the input size.

    Keys are unique within a commit, so deduplicating before the shuffle would save little and
    would force each task to sort its entire input.
    """
    num_partitions = estimate_partition_count(
        df.sparkSession, estimated_bytes(df), _BYTES_PER_MERGE
    )
    return latest_per_key(
        df.repartition(num_partitions, *keys), keys, [*version, COMMIT]
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


class FolderTable:
    """An append-only or keyed table. Keyed tables are deduplicated at read time (merge-on-read)."""

    kind = "cumulative"

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = RETENTION
    ) -> None:
        self.folder = Location(spark, path)
        self.retention = retention
        self._log = CommitFolder(self.folder)
        self._layout_file = self.folder / _LAYOUT_FILE

    @property
    def draft_target(self) -> FolderTable:
        """The table whose staging directories this store's writer accepts in place of rows."""
        return self

    def exists(self) -> bool:
        return self._layout_file.exists()

    def holds(self, batch: Batch) -> bool:
        return self._holds(batch, self._log.commits())

    def layout(self) -> Layout:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        metadata = json.loads(self._layout_file.read_text())
        if (kind := metadata.pop("kind")) != self.kind:
            raise ValueError(f"{self.folder.path} is a {kind} table, not {self.kind}")
        return Layout(StructType.fromJson(metadata.pop("schema")), **metadata)

    def open(self, layout: Layout) -> BatchWriter:
        if not self.exists():
            columns = {
                name: [*getattr(layout, name)]
                for name in ("keys", "version", "partition_by")
            }
            metadata = {
                "kind": self.kind,
                "schema": layout.schema.jsonValue(),
                **columns,
            }
            self._layout_file.create_text(json.dumps(metadata))
        elif _describe_layout(self.layout()) != _describe_layout(layout):
            raise ValueError(
                f"{self.folder.path} holds {_describe_layout(self.layout())}, not {_describe_layout(layout)}"
            )

        def ensure_staged(rows: DataFrame | Location) -> Location:
            if isinstance(rows, Location):
                return rows
            return self._log.draft(layout.one_per_key(rows), layout.partition_by)

        def write(rows: DataFrame | Location, batch: Batch) -> bool:
            commits = self._log.commits()
            if self._holds(batch, commits):
                return False
            commit = Commit.of(batch, commits)
            self._publish(ensure_staged(rows), commit)
            commits.append(commit)
            if (commit.serial + 1) % COMMITS_PER_CHECK == 0:
                self._fold(self._outgrown(self._live(commits)))
                commits = self._log.commits()
            self._expire(commits, self.retention)
            return True

        return write

    def adopt(self, staging_dir: Location, batch: Batch) -> None:
        """Commit Parquet files that this library has just staged with the table's layout."""
        self._publish(staging_dir, Commit.of(batch, self._log.commits()))

    def read(self) -> DataFrame:
        return self._read(self._live(self._log.commits()))

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows written by ``batch``, which must be the latest or not yet expired."""
        return self._read(
            [commit for commit in self._log.commits() if commit.is_of(batch)]
        )

    def live_paths(self) -> list[str]:
        """Return the paths of the commits that make up the current table state."""
        return list(map(self._log.path_of, self._live(self._log.commits())))

    def compact(self) -> None:
        """Compact all live commits into one to keep reads fast."""
        self._fold(self._live(self._log.commits()))

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        layout = self.layout()
        self.replace(
            self._log.draft(rows.select(*layout.schema.names), layout.partition_by)
        )

    def replace(self, staging_dir: Location) -> None:
        """Like :meth:`adopt`, but overwrite atomically and expire the old commits immediately."""
        commits = self._log.commits()
        self._supersede(
            commits, staging_dir, Commit.compaction(0, _next_serial(commits))
        )
        self.expire()

    def expire(self) -> None:
        """Delete this application's superseded commits, ignoring the retention period."""
        self._expire(self._log.commits(), timedelta(0))

    def superseded(self) -> list[str]:
        """Return the paths of commits that new reads no longer need and that can be deleted."""
        return list(map(self._log.path_of, self._stale(self._log.commits())))

    def _holds(self, batch: Batch, commits: Sequence[Commit]) -> bool:
        if any(commit.is_of(batch) for commit in commits):
            return True
        compactions = [commit for commit in self._live(commits) if commit.is_compaction]
        return batch.number <= self._last_batches(compactions).get(batch.writer, -1)

    def _last_batches(self, commits: Sequence[Commit]) -> dict[str, int]:
        last_batch_by_writer: dict[str, int] = {}
        for commit in commits:
            if not commit.is_compaction:
                writer, _, batch_number = commit.label.rpartition("_")
                last_batch_by_writer[writer] = int(batch_number)
            elif (
                batches_file := self.folder / f"{commit.name}/{_BATCHES_FILE}"
            ).exists():
                last_batch_by_writer |= json.loads(batches_file.read_text())
        return last_batch_by_writer

    def _publish(self, staging_dir: Location, commit: Commit) -> None:
        self._log.publish(staging_dir, commit)
        _own_commits[self._log.path_of(commit)] = None

    def _supersede(
        self, commits: Sequence[Commit], staging_dir: Location, compaction: Commit
    ) -> None:
        (staging_dir / _BATCHES_FILE).create_text(
            json.dumps(self._last_batches(commits))
        )
        self._publish(staging_dir, compaction)

    def _outgrown(self, live_commits: list[Commit]) -> list[Commit]:
        """Select commits to compact, starting at the first no larger than all later ones combined.

        After compaction, each commit is at most half the size of the previous one. A row is
        rewritten only when the commit containing it doubles in size.
        """
        sizes = [(self.folder / commit.name).size() for commit in live_commits]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return live_commits[next(start_indices, len(live_commits)) :]

    def _fold(self, commits: Sequence[Commit]) -> None:
        if len(commits) > 1:
            df = self._read(commits)
            partition_by = self.layout().partition_by
            staging_dir = self._log.draft(
                df if partition_by else df.hint("rebalance"), partition_by
            )
            self._supersede(
                commits,
                staging_dir,
                Commit.compaction(commits[0].first, commits[-1].serial),
            )

    def _expire(self, commits: Sequence[Commit], retention: timedelta) -> None:
        now = time.monotonic()
        for commit in self._stale(commits):
            path = self._log.path_of(commit)
            # Keep the latest batch even after compaction, as its job may still read it back.
            if path not in _own_commits or commit.serial == commits[-1].serial:
                continue
            superseded_at = _own_commits[path] = _own_commits[path] or now
            if now - superseded_at >= retention.total_seconds():
                (self.folder / commit.name).discard()
                del _own_commits[path]

    def _stale(self, commits: Sequence[Commit]) -> list[Commit]:
        return sorted(set(commits) - set(self._live(commits)))

    def _live(self, commits: Sequence[Commit]) -> list[Commit]:
        live_commits: list[Commit] = []
        for commit in reversed(commits):
            if not live_commits or commit.serial < live_commits[-1].first:
                live_commits.append(commit)
        return live_commits[::-1]

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        layout = self.layout()
        df = self._log.read(layout.schema, commits)
        if layout.keys and len(commits) > 1:
            df = read_latest_rows(df, layout.keys, layout.version)
        return df.drop(COMMIT)


def _describe_layout(layout: Layout) -> str:
    key_description = f"keyed by {[*layout.keys]}, newest by {[*layout.version]}"
    return f"{layout.schema.simpleString()} {key_description}, divided by {[*layout.partition_by]}"


class SnapshotTable(FolderTable):
    """A table that is fully overwritten by each batch."""

    kind = "snapshot"

    def _live(self, commits: Sequence[Commit]) -> list[Commit]:
        return list(commits[-1:])


def open_table(spark: SparkSession, path: str) -> FolderTable:
    """Open the existing table at ``path``, using the table kind recorded in its metadata."""
    layout_file = Location(spark, path) / _LAYOUT_FILE
    if not layout_file.exists():
        raise FileNotFoundError(f"no table has been written to {path}")
    classes_by_kind = {
        table_cls.kind: table_cls for table_cls in (FolderTable, SnapshotTable)
    }
    return classes_by_kind[json.loads(layout_file.read_text())["kind"]](spark, path)


def sibling_tables(stores: Mapping[str, Store]) -> dict[str, FolderTable] | None:
    """Return the stores' tables if they are distinct and share a parent directory, else ``None``.

    A shared parent allows staged files to be moved between the tables with a rename.
    """
    tables = {
        name: getattr(store, "draft_target", None) for name, store in stores.items()
    }
    paths = {table.folder.uri() for table in tables.values() if table}
    parents = {path.rpartition("/")[0] for path in paths}
    return tables if len(paths) == len(stores) and len(parents) == 1 else None


def stage_routed_rows(
    rows: DataFrame, route_col: str, tables: Mapping[str, FolderTable], batch: Batch
) -> dict[str, DataFrame | Location]:
    """Stage ``rows`` in one write, routing each to the append-only table named in ``route_col``.

    Returns the input for each table's writer: its staging directory, or an empty DataFrame if it
    has none. Staging directories are created atomically and named after the batch, so a retry
    reuses those left by a failed attempt.
    """
    staging_dirs = {
        name: table.folder / f"_drafts/{_batch_label(batch)}"
        for name, table in tables.items()
    }
    pending = (name for name, table in tables.items() if not table.holds(batch))
    if missing := {
        name: staging_dirs[name] for name in pending if not staging_dirs[name].exists()
    }:
        _write_partitioned(rows, route_col, missing)
    empty_df = empty_dataframe(rows.sparkSession, rows.drop(route_col).schema)
    return {
        name: path if path.exists() else empty_df for name, path in staging_dirs.items()
    }


def _write_partitioned(
    rows: DataFrame, route_col: str, staging_dirs: Mapping[str, Location]
) -> None:
    """Write ``rows`` to the staging directories selected by ``route_col``, with no shuffle or sort.

    Directories that receive no rows are not created.
    """
    spark = rows.sparkSession
    first_dir = next(iter(staging_dirs.values()))
    table_index = coalesce(
        *(when(col(route_col) == name, i) for i, name in enumerate(staging_dirs))
    )
    routed_df = (
        rows.withColumn(_PLACE, table_index).filter(isnotnull(_PLACE)).drop(route_col)
    )
    writer = routed_df.write.option(
        "parquet.block.size", _ROW_GROUP_BYTES // len(staging_dirs)
    )
    # Once a task has this many files open, it falls back to sorting its remaining rows.
    writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(len(staging_dirs) + 1)
    }
    temp_dir = Location(spark, f"{first_dir.path}.{uuid.uuid4().hex}")
    try:
        with session_settings(spark, writer_conf):
            writer.parquet(temp_dir.path, partitionBy=_PLACE)
        for i, staging_dir in enumerate(staging_dirs.values()):
            if (partition_dir := temp_dir / f"{_PLACE}={i}").exists():
                partition_dir.rename(staging_dir)
    finally:
        temp_dir.discard()
