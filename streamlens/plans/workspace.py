"""Helpers that create scratch stores and topic replays for plans."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from streamlens.sinks.folders import FolderTable, SnapshotTable
from streamlens.sources.tables import table_source
from streamlens.sources.topics import FolderTopics
from streamlens.storage import create_scratch_dir
from streamlens.streaming.job import Job
from streamlens.streaming.replay import Replay, make_feed_starter


def new_table(spark: SparkSession) -> FolderTable:
    """Create an empty table in shared scratch space."""
    return FolderTable(spark, create_scratch_dir(spark).path)


def new_snapshot(spark: SparkSession) -> SnapshotTable:
    """Create an empty snapshot table in shared scratch space. Each batch overwrites it."""
    return SnapshotTable(spark, create_scratch_dir(spark).path)


def new_topics(spark: SparkSession) -> FolderTopics:
    """Create an empty set of topics in shared scratch space."""
    return FolderTopics(spark, create_scratch_dir(spark).path)


def new_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database, visible only to this process."""
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def replay_clicks(
    spark: SparkSession, data_dir: str, start_job: Callable[..., Job], *args, **kwargs
) -> Replay:
    """Build a replay that feeds the captured click topic to a job."""
    source = table_source(spark, data_dir, "click_messages")
    return Replay(source, make_feed_starter(start_job, *args, **kwargs))


def replay_profiles(
    spark: SparkSession, data_dir: str, start_job: Callable[..., Job], *args, **kwargs
) -> Replay:
    """Build a replay that feeds the captured profile topic to a job."""
    source = table_source(spark, data_dir, "profile_messages")
    return Replay(source, make_feed_starter(start_job, *args, **kwargs))
