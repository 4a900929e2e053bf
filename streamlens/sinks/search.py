"""A store backed by an Elasticsearch index. Requires the Elasticsearch connector for Spark."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, octet_length, when

from streamlens.sinks.base import Batch, BatchWriter, Layout
from streamlens.sinks.identity import version_text, with_row_ids

CONNECTOR = "org.elasticsearch.spark.sql"
_DOCUMENT_ID = "document_id"
_VERSION = "document_version"
_MAX_ID_BYTES = 512
# Painless script run when the document ID already exists. Its params hold the incoming document.
_REPLACE_UNLESS_NEWER = (
    f"if (ctx._source.{_VERSION} != null "
    f"&& ctx._source.{_VERSION}.compareTo(params.{_VERSION}) > 0) {{ ctx.op = 'noop' }} "
    "else { for (name in %s) { ctx._source[name] = params[name] } }"
)


@dataclass(frozen=True)
class SearchIndex:
    """The index or index pattern ``resource``, on the cluster at ``nodes`` (``host:port,...``).

    Every document has an ID, so retries overwrite rather than create duplicates. With a single key
    column, its value is used directly if it is a valid ID; all other IDs are hashes. Versioned rows
    use a scripted upsert that never overwrites a newer document, regardless of batch order.
    """

    spark: SparkSession
    nodes: str
    resource: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def open(self, layout: Layout) -> BatchWriter:
        options = {"es.mapping.id": _DOCUMENT_ID, "es.mapping.exclude": _DOCUMENT_ID}
        if layout.version:
            options |= _scripted_upsert([*layout.schema.names, _VERSION])

        def write(rows: DataFrame, batch: Batch) -> None:
            documents = with_row_ids(rows, layout, batch, _DOCUMENT_ID)
            if len(layout.keys) == 1:
                key = col(layout.keys[0]).cast("string")
                valid_id = when(octet_length(key).between(1, _MAX_ID_BYTES), key)
                documents = documents.withColumn(
                    _DOCUMENT_ID, coalesce(valid_id, _DOCUMENT_ID)
                )
            if layout.version:
                documents = documents.withColumn(_VERSION, version_text(layout))
            documents.write.save(
                format=CONNECTOR, mode="append", **options | self._options()
            )

        return write

    def read(self) -> DataFrame:
        return self.spark.read.load(format=CONNECTOR, **self._options()).drop(_VERSION)

    def _options(self) -> dict[str, str]:
        return {"es.nodes": self.nodes, "es.resource": self.resource, **self.options}


def _scripted_upsert(fields: list[str]) -> dict[str, str]:
    return {
        "es.write.operation": "upsert",
        "es.update.retry.on.conflict": "5",
        "es.update.script.lang": "painless",
        "es.update.script.inline": _REPLACE_UNLESS_NEWER % fields,
        "es.update.script.params": ",".join(f"{name}:{name}" for name in fields),
    }
