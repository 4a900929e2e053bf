"""Named indexes that can be queried together by wildcard, like a dashboard index pattern."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import chain
from typing import Protocol
from urllib.parse import quote_plus, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    substr,
    translate,
    url_decode,
    url_encode,
)
from pyspark.sql.types import StringType, StructField, StructType

from streamlens.sinks.base import Batch, Layout, Store
from streamlens.sinks.folders import (
    CommitFolder,
    FolderTable,
    read_latest_rows,
    empty_dataframe,
    read_commits,
)
from streamlens.sinks.search import SearchIndex
from streamlens.sources.wildcards import wildcard_regex
from streamlens.storage import Location

_FOLDER = "index"

Tables = dict[str, FolderTable]


class Indexes(Protocol):
    """A collection of stores accessed by name."""

    def index(self, name: str) -> Store:
        """Return the named index, which does not have to exist yet."""

    def scan(self, pattern: str, schema: StructType) -> DataFrame:
        """Read ``index_name`` and the ``schema`` fields from all indexes matching ``pattern``.

        Matching is case-sensitive, and ``*`` matches any text. Fields missing from an index are
        returned as null.
        """


@dataclass(frozen=True)
class FolderIndexes:
    """Indexes or data lake sections, each stored as a Parquet table under ``root``.

    Loads, reads and rewrites use one job or scan per group of compatible layouts, regardless of
    the number of indexes.
    """

    spark: SparkSession
    root: str

    def index(self, name: str) -> FolderTable:
        return FolderTable(self.spark, f"{self.root}/{_FOLDER}={_escape(name)}")

    def names(self, pattern: str = "*") -> list[str]:
        dir_names = Location(self.spark, self.root).names(f"{_FOLDER}=")
        names = (
            unquote_plus(name.partition("=-")[2].replace("~", "%"))
            for name in dir_names
        )
        return [
            name
            for name in names
            if re.fullmatch(wildcard_regex(pattern), name, re.DOTALL)
        ]

    def scan(self, pattern: str, schema: StructType) -> DataFrame:
        tables = {name: self.index(name) for name in self.names(pattern)}
        documents = empty_dataframe(self.spark, schema).select(
            lit("").alias("index_name"), "*"
        )
        for layout, group in _group_compatible_tables(tables):
            documents = documents.union(
                _conform_to_schema(self._read_together(layout, group), schema)
            )
        return documents

    def load(
        self,
        documents: DataFrame,
        names: Sequence[str],
        batch: Batch,
        keys: Sequence[str] = (),
    ) -> None:
        """Write the documents whose ``index_name`` is one of ``names`` to those indexes."""
        layout = Layout(documents.drop("index_name").schema, keys)
        tables = {
            name: table
            for name in names
            if not (table := self.index(name)).holds(batch)
        }
        with self._drafts(documents, tables) as staged:
            for table, staging_dir in staged:
                table.open(layout)
                table.adopt(staging_dir, batch)

    def rewrite(
        self, names: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically overwrite each named index with the result of applying ``transform``.

        ``transform`` receives documents from multiple indexes at once, with their ``index_name``.
        """
        for layout, group in _group_compatible_tables(
            {name: self.index(name) for name in names}
        ):
            with self._drafts(
                transform(self._read_together(layout, group)), group
            ) as staged:
                for table, staging_dir in staged:
                    table.replace(staging_dir)

    def _read_together(self, layout: Layout, tables: Tables) -> DataFrame:
        paths_per_table = [table.live_paths() for table in tables.values()]
        schema = StructType([*layout.schema, StructField(_FOLDER, StringType())])
        df = read_commits(
            Location(self.spark, self.root), schema, list(chain(*paths_per_table))
        )
        if layout.keys and any(len(paths) > 1 for paths in paths_per_table):
            df = read_latest_rows(df, [_FOLDER, *layout.keys], layout.version)
        index_name = url_decode(translate(substr(_FOLDER, lit(2)), "~", "%"))
        return df.select(index_name.alias("index_name"), *layout.schema.names)

    @contextmanager
    def _drafts(
        self, documents: DataFrame, tables: Tables
    ) -> Iterator[list[tuple[FolderTable, Location]]]:
        """Stage documents in one partitioned write and yield (table, staging directory) pairs."""
        escaped_name = regexp_replace(url_encode("index_name"), "[*]", "%2A")
        partition_value = concat(lit("-"), translate(escaped_name, "%", "~"))
        filtered_df = documents.filter(F.col("index_name").isin(*tables))
        routed_df = filtered_df.withColumn(_FOLDER, partition_value).drop("index_name")
        staging_root = CommitFolder(Location(self.spark, self.root)).draft(
            routed_df, [_FOLDER]
        )
        try:
            partition_dirs = [
                staging_root / f"{_FOLDER}={_escape(name)}" for name in tables
            ]
            for partition_dir in partition_dirs:
                partition_dir.make_folder()
            yield list(zip(tables.values(), partition_dirs))
        finally:
            staging_root.discard()


def _escape(name: str) -> str:
    """Encode ``name`` as a non-empty partition value that Spark will not alter."""
    return "-" + quote_plus(name).replace("~", "%7E").replace("%", "~")


def _group_compatible_tables(tables: Tables) -> list[tuple[Layout, Tables]]:
    """Group tables that can be read in one scan, merging their schemas into a layout per group."""
    groups: list[tuple[Layout, Tables]] = []
    for name, table in tables.items():
        layout = table.layout()
        group = next((group for group in groups if _can_merge(group[0], layout)), None)
        if group is None:
            groups.append(group := (layout, {}))
        merged_layout, members = group
        members[name] = table
        for column in layout.schema:
            if column.name not in merged_layout.schema.names:
                merged_layout.schema.add(column)
    return groups


def _can_merge(left: Layout, right: Layout) -> bool:
    common = set(left.schema.names) & set(right.schema.names)
    same_types = all(
        left.schema[name].dataType == right.schema[name].dataType for name in common
    )
    return same_types and replace(right, schema=left.schema) == left


@dataclass(frozen=True)
class SearchIndexes:
    """The indexes of the Elasticsearch cluster at ``nodes``."""

    spark: SparkSession
    nodes: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def index(self, name: str) -> SearchIndex:
        return SearchIndex(self.spark, self.nodes, name, self.options)

    def scan(self, pattern: str, schema: StructType) -> DataFrame:
        options = {**self.options, "es.read.metadata": "true"}
        documents = SearchIndex(self.spark, self.nodes, pattern, options).read()
        return _conform_to_schema(
            documents.withColumn("index_name", F.col("_metadata")["_index"]), schema
        )


def _conform_to_schema(documents: DataFrame, schema: StructType) -> DataFrame:
    existing_columns = set(documents.columns)
    columns = (
        F.col(f.name) if f.name in existing_columns else lit(None) for f in schema
    )
    return documents.select(
        "index_name",
        *(col.cast(f.dataType).alias(f.name) for col, f in zip(columns, schema)),
    )
