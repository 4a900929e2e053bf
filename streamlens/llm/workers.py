"""Python worker setup for running the corpus operators on a cluster."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from importlib import resources
from typing import Any
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from streamlens.session import missing_defaults
from streamlens.storage import create_scratch_dir

_PACKAGE = "streamlens"
_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch of texts can grow tenfold as a worker processes it. This limit equals two slices.
_BATCH_BYTES = 3_800_000
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession, batch_bytes: int = _BATCH_BYTES) -> None:
    """Ship this library to the session's workers, so they can import it without installing it.

    Also limits the Arrow batch size, unless the session already sets its own limit. That setting
    has to stay in place, because the operators' results are evaluated lazily.
    """
    for name, value in missing_defaults(
        spark, {_BATCH_CONFIG_KEY: str(batch_bytes)}
    ).items():
        spark.conf.set(name, value)
    if spark.sparkContext in _prepared_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(path, source)
    zip_path = create_scratch_dir(spark) / f"{_PACKAGE}-workers.zip"
    zip_path.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())
    _prepared_contexts.add(spark.sparkContext)


def _iter_source_files(directory: Any, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
