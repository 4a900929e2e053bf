"""Streaming and batch reads of Parquet datasets that grow over time."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streamlens.sources.wildcards import wildcard_regex
from streamlens.storage import Location


@dataclass(frozen=True)
class ParquetSource:
    """A source that reads a Parquet file, or a directory recursively.

    The last segment of ``path`` may be a comma-separated list of names with ``*`` wildcards. The
    paths do not have to exist yet. ``options`` are passed to Spark's file stream source; use
    ``maxBytesPerTrigger`` to limit the batch size.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        parent, sep, basename = self.path.rstrip("/").rpartition("/")
        # By default Spark skips a file that is a week older than the newest one it has seen.
        options = {
            "recursiveFileLookup": "true",
            "maxFileAge": "36500d",
            **self.options,
        }
        # Use a glob pattern so that the path can be a single file or not exist yet.
        pattern = f"{parent}{sep}{{{basename}}}"
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(pattern)
        )

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(location.path for location in self._places()))

    def size(self) -> int:
        """Return the current total size in bytes."""
        return sum(location.size() for location in self._places())

    def _places(self) -> list[Location]:
        parent, sep, basename = self.path.rstrip("/").rpartition("/")
        names = basename.split(",")
        if "*" in basename:
            entries = Location(self.spark, parent or ".").names()
            visible_names = (
                name for name in entries if not name.startswith(("_", "."))
            )
            names = list(
                filter(re.compile(wildcard_regex(*names)).fullmatch, visible_names)
            )
        locations = (Location(self.spark, f"{parent}{sep}{name}") for name in names)
        return [location for location in locations if location.exists()]
