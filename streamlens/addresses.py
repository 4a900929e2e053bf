"""Create sources and sinks from addresses given on the command line or in a config file.

    kafka://host:9092,host:9093    the topics of a Kafka cluster
    es://host:9200                 the indexes of an Elasticsearch cluster
    es://host:9200/name            a single Elasticsearch index
    jdbc:...#name                  a database table
    console: or console:20         console output of all rows in each batch, or the first 20
    anything else                  a directory on a Hadoop file system

Topics and search indexes take connector options as a query string: ``kafka://host:9092?a=1&b=2``.
"""

from __future__ import annotations

from urllib.parse import parse_qsl

from pyspark.sql import SparkSession

from streamlens.sinks.base import Store
from streamlens.sinks.console import ConsoleSink
from streamlens.sinks.database import DatabaseTable
from streamlens.sinks.folders import FolderTable
from streamlens.sinks.search import SearchIndex
from streamlens.sources.indexes import FolderIndexes, Indexes, SearchIndexes
from streamlens.sources.topics import FolderTopics, KafkaTopics, Topics

_KAFKA = "kafka://"
_SEARCH = "es://"
_DATABASE = "jdbc:"
_CONSOLE = "console:"


def open_topics(spark: SparkSession, address: str) -> Topics:
    """Return a topic source backed by a Kafka cluster or a directory."""
    location, options = _parse_address(address)
    if location.startswith(_KAFKA):
        return KafkaTopics(spark, location.removeprefix(_KAFKA), options)
    return FolderTopics(spark, location, options)


def open_indexes(spark: SparkSession, address: str) -> Indexes:
    """Return an index source backed by an Elasticsearch cluster or a directory."""
    if address.startswith(_SEARCH):
        return SearchIndexes(spark, *_parse_address(address.removeprefix(_SEARCH)))
    return FolderIndexes(spark, address)


def open_store(spark: SparkSession, address: str) -> Store:
    """Return the console, JDBC, Elasticsearch or file sink for ``address``."""
    if address.startswith(_CONSOLE):
        max_rows = address.removeprefix(_CONSOLE)
        return ConsoleSink(int(max_rows) if max_rows else None)
    if address.startswith(_DATABASE):
        url, separator, table = address.rpartition("#")
        if not separator:
            raise ValueError("a database address must end in #<table name>")
        return DatabaseTable(spark, url, table)
    if address.startswith(_SEARCH):
        location, options = _parse_address(address.removeprefix(_SEARCH))
        nodes, _, index = location.partition("/")
        if not index:
            raise ValueError("a search index address must end in /<index name>")
        return SearchIndex(spark, nodes, index, options)
    return FolderTable(spark, address)


def _parse_address(address: str) -> tuple[str, dict[str, str]]:
    location, _, query = address.partition("?")
    return location, dict(parse_qsl(query))
