"""Shared storage utilities: Hadoop file system operations and scratch space for jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from streamlens.session import is_local, session_settings


class Location:
    """A file or directory path. Used only for metadata and small files, never for table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._handle).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_mounted(self) -> bool:
        """Return whether this path is on a locally mounted file system (the ``file`` scheme)."""
        return self._files.getUri().getScheme() == "file"

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``; empty if the directory is missing."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._handle)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths as a single string, since every JVM call is a round trip.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.split("\n"))
        return sorted(name for name in names if name and name.startswith(prefix))

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._files.getContentSummary(self._handle).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def rename(self, target: Location) -> None:
        """Atomically rename this path to ``target``. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._handle.getParent())
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete this path recursively. Use only on paths that this application created."""
        self._files.delete(self._handle, True)

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically, so readers never see partial ``content``."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.rename(self)

    def _java(self, name: str) -> Any:
        return getattr(self.spark._jvm, name)


# The directory of the innermost active short_lived_scratch block, if any.
_enclosing_scratch: ContextVar[Location | None] = ContextVar(
    "enclosing_scratch", default=None
)


def shared_storage_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamlens-"))
    return sc.getCheckpointDir()


def _new_folder(spark: SparkSession) -> Location:
    folder = Location(
        spark, f"{shared_storage_root(spark).rstrip('/')}/streamlens-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    return folder


def create_scratch_dir(spark: SparkSession) -> Location:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    scratch_dir = _new_folder(spark)
    scratch_dir._files.deleteOnExit(scratch_dir._handle)
    return scratch_dir


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[Location]:
    """Yield a new, empty directory in shared storage and delete it when the block exits.

    DataFrames materialized inside the block are also written there, so long-running jobs do not
    leak temporary files.
    """
    scratch_dir = _new_folder(spark)
    token = _enclosing_scratch.set(scratch_dir)
    try:
        yield scratch_dir
    finally:
        _enclosing_scratch.reset(token)
        scratch_dir.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates lineage in a way that survives executor loss, freezes values that depend on
    partitioning, and gives the planner accurate size statistics for broadcast decisions.
    """
    scratch_dir = _enclosing_scratch.get() or create_scratch_dir(rows.sparkSession)
    path = f"{scratch_dir.path}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate ``metrics`` for the written rows."""
    materialized = materialize(rows)
    agg_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialized, materialized.agg(*agg_exprs).first().asDict()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block, and unpersist them on exit."""
    # Let AQE coalesce a cached shuffle, which otherwise keeps all its partitions, however small.
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with session_settings(rows.sparkSession, aqe_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def populate_cache(rows: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Populate the cache backing ``rows`` and return the ``metrics`` observed in the same pass.

    An aggregate query would rescan the populated cache and then shuffle. Select only the columns
    that ``metrics`` need; all columns of the persisted DataFrame are cached regardless.
    """
    observation = Observation()
    agg_exprs = (metric.alias(name) for name, metric in metrics.items())
    rows.observe(observation, *agg_exprs).write.save(format="noop", mode="append")
    return observation.get
