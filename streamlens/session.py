"""SparkSession creation and configuration."""

from __future__ import annotations

import math
import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings that must be in place before the session starts.
_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing call sites costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Compressed JSON is expensive to process per byte, so even small inputs benefit from several tasks.
_SMALL_SPLITS = {"spark.sql.files.openCostInBytes": "512k"}
# Defaults that apply unless overridden by the cluster config or the command line.
_SQL_DEFAULTS = {
    **_SMALL_SPLITS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this encoding has column statistics, so time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_BYTES_PER_PARTITION = 1 << 20

_applied_defaults: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()

# One lock per session. Streaming micro-batches run in their own session, so they never wait on
# the lock held by the code that started the stream.
_settings_locks: WeakKeyDictionary[SparkSession, AbstractContextManager] = (
    WeakKeyDictionary()
)


def build_session(
    app_name: str = "streamlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults, overridden by ``settings``.

    The library also works with any other session; results never depend on the session time zone.
    """
    conf = SparkConf().setAll(list({**_STARTUP_DEFAULTS, **(settings or {})}.items()))
    spark = SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
    defaults = dict(_SQL_DEFAULTS)
    if is_local(spark):
        defaults[SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    for name, value in missing_defaults(spark, defaults).items():
        spark.conf.set(name, value)
        _applied_defaults.setdefault(spark, {})[name] = value
    return spark


def is_user_configured(spark: SparkSession, name: str) -> bool:
    """Return whether a setting has a value other than the default :func:`build_session` applied."""
    return spark.conf.get(name, None) not in (
        None,
        _applied_defaults.get(spark, {}).get(name),
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in ``defaults`` that are not already set on the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def estimate_partition_count(
    spark: SparkSession, input_bytes: int, max_partition_bytes: int
) -> int:
    """Estimate a partition count from input size, for when adaptive execution cannot choose one."""
    cores = spark.sparkContext.defaultParallelism
    parallelism = min(cores, math.ceil(input_bytes / _MIN_BYTES_PER_PARTITION))
    return max(parallelism, math.ceil(input_bytes / max_partition_bytes), 2)


def finer_splits(spark: SparkSession, per_core: int) -> AbstractContextManager:
    """Temporarily increase the number of file splits, without overriding existing settings.

    A scan of a small table pruned to one of ``per_core`` time periods still uses every core.
    """
    num_splits = str(per_core * spark.sparkContext.defaultParallelism)
    defaults = {
        **_SMALL_SPLITS,
        "spark.sql.files.minPartitionNum": num_splits,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_splits,
    }
    return session_settings(spark, missing_defaults(spark, defaults))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    with _settings_locks.setdefault(spark, threading.RLock()):
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
