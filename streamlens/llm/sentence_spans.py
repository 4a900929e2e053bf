"""Deduplicate passages across a corpus using a sliding window of sentences.

A sentence ends at a line break, at ``.``, ``!`` or ``?`` (with an optional closing quote or
bracket) followed by whitespace, or at their full-width forms. Every window of ``span_size``
consecutive sentences is a span, compared with whitespace removed and A-Z lowercased. A span's
first occurrence is the earliest one in the document with the smallest id; sentences covered by
any other occurrence are removed.

``min_bytes`` is the minimum passage length. Shorter duplicate ranges are treated as common phrases
and kept, and a window of fewer sentences also counts as a span if it reaches this length.

Only hashes and offsets are shuffled. Occurrences are aggregated map-side, and the join back
handles skew by splitting spans that many documents share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from streamlens.llm.arrays import (
    rebatch_by_text_size,
    from_strings,
    mix64,
    offsets_to_row_indices,
)
from streamlens.llm.frames import (
    let,
    deduplicate_by_id,
    repartition_if_small,
    sanitize_text,
    unique_column_name,
    with_lookup_columns,
)
from streamlens.llm.words import build_byte_class_table, classify_bytes
from streamlens.llm.workers import prepare_workers
from streamlens.operators.lookups import lookup_join
from streamlens.storage import materialize

SENTENCES_PER_SPAN = 3
# Roughly 30 words.
MIN_BYTES = 180

_STOP, _CLOSER, _BLANK, _BREAK = 1, 2, 3, 4
_BYTE_CLASSES = build_byte_class_table(
    rb"[.!?]", rb"[\"')\]]", rb"[ \t]", rb"[\x0a-\x0d]"
)
_CJK_TERMINATORS = [re.compile(stop.encode()) for stop in "。！？"]

# Keep 96 bits of each span's hash, enough to distinguish a trillion spans.
_DIGEST_DTYPE = np.dtype([("hash", "<i8"), ("check", "<i4"), ("unused", "<i4")])
_SPAN_SCHEMA = "id long, hash long, check int, start int, end int, is_echo boolean"


def remove_repeated_spans(
    docs: DataFrame,
    span_size: int = SENTENCES_PER_SPAN,
    min_bytes: int | None = MIN_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove repeated spans from each document's text, regardless of its length.

    Adds ``removed`` (the ``start`` and exclusive ``end`` of each removed range, as UTF-8 byte
    offsets into the original), ``n_bytes_removed`` and ``has_repeats``. If ``min_bytes`` is None,
    spans have exactly ``span_size`` sentences and every sentence in a duplicate span is removed.

    Texts without repeats, including null and empty ones, are unchanged; a fully duplicated passage
    becomes empty. Ids are integers, and rows with a null id are excluded from matching. Rows are
    deduplicated by id, keeping the maximum text value.
    """
    docs = deduplicate_by_id(docs, id_column, col(text))
    removals = _find_removal_ranges(docs, span_size, min_bytes, id_column, text)

    def build_columns(removal: Column) -> dict[str, Column]:
        return {
            text: _remove_ranges(text, removal),
            "removed": coalesce(removal["removed"], array()),
            "n_bytes_removed": zeroifnull(removal["n_bytes"]),
            "has_repeats": removal.isNotNull(),
        }

    return with_lookup_columns(docs, col(id_column), removals, build_columns)


def trim_repeated_spans(
    docs: DataFrame,
    span_size: int = SENTENCES_PER_SPAN,
    min_bytes: int | None = MIN_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Like :func:`remove_repeated_spans`, but add no columns and drop texts that become blank.

    For trimmed documents, ``length_column`` is set to the remaining character count.
    """
    docs = deduplicate_by_id(docs, id_column, col(text))
    removals = _find_removal_ranges(docs, span_size, min_bytes, id_column, text)
    flag_column = unique_column_name(docs, "was_cut")

    def build_columns(removal: Column) -> dict[str, Column]:
        return {text: _remove_ranges(text, removal), flag_column: removal.isNotNull()}

    trimmed = with_lookup_columns(docs, col(id_column), removals, build_columns)
    if length_column:
        length = when(col(flag_column), F.length(text)).otherwise(col(length_column))
        trimmed = trimmed.withColumn(length_column, length)
    return trimmed.filter(~col(flag_column) | col(text).rlike(r"\S")).drop(flag_column)


def _find_removal_ranges(
    docs: DataFrame, span_size: int, min_bytes: int | None, id_column: str, text: str
) -> DataFrame:
    if span_size < 1:
        raise ValueError("a span needs at least one sentence")
    prepare_workers(docs.sparkSession)
    texts = (
        repartition_if_small(docs)
        .select(col(id_column).cast("long"), sanitize_text(text))
        .toDF("id", "text")
    )

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_spans(batch, span_size, min_bytes)
            for batch in rebatch_by_text_size(batches)
        )

    spans = materialize(
        texts.filter(isnotnull("id")).mapInArrow(hash_spans, _SPAN_SCHEMA)
    )
    return materialize(_merge_spans(_find_duplicate_spans(spans), min_bytes or 0))


def _extract_spans(
    batch: pa.RecordBatch, span_size: int, min_bytes: int | None
) -> pa.RecordBatch:
    """Extract and hash a batch's spans. ``is_echo`` flags repeats within the same document."""
    data, bounds = from_strings(batch["text"])
    byte_classes = classify_bytes(data, _BYTE_CLASSES)
    nonspace_indices = np.flatnonzero(byte_classes < _BLANK)
    normalized = data[nonspace_indices].tobytes().lower()
    starts = _find_sentence_starts(byte_classes, nonspace_indices, normalized, bounds)
    raw_starts = np.append(nonspace_indices, len(data))[starts]
    offsets = raw_starts.searchsorted(bounds)
    doc_indices = offsets_to_row_indices(offsets)

    def find_windows(count: int, min_length: int) -> np.ndarray:
        first = np.flatnonzero(
            np.arange(len(doc_indices)) + count <= offsets[doc_indices + 1]
        )
        end = np.minimum(raw_starts[first + count], bounds[doc_indices[first] + 1])
        return np.stack([first, first + count, end])[
            :, end - raw_starts[first] >= min_length
        ]

    short_windows = [
        find_windows(count, min_bytes)
        for count in range(1, span_size)
        if min_bytes is not None
    ]
    first, stop, end = np.concatenate(
        [find_windows(span_size, 0), *short_windows], axis=1
    )
    span_slices = map(slice, starts[first].tolist(), starts[stop].tolist())
    digest_bytes = b"".join(
        map(xxhash.xxh3_128_digest, map(normalized.__getitem__, span_slices))
    )
    digests = np.frombuffer(digest_bytes, _DIGEST_DTYPE)
    rows = doc_indices[first]

    doc_span_keys = digests["hash"].view(np.uint64) ^ mix64(rows.astype(np.uint64))
    is_repeat = np.ones(len(first), bool)
    is_repeat[np.unique(doc_span_keys, return_index=True)[1]] = False
    return pa.record_batch(
        {
            "id": batch["id"].take(rows),
            "hash": digests["hash"],
            "check": digests["check"],
            "start": (raw_starts[first] - bounds[rows]).astype(np.int32),
            "end": (end - bounds[rows]).astype(np.int32),
            "is_echo": is_repeat,
        }
    )


def _find_sentence_starts(
    byte_classes: np.ndarray,
    nonspace_indices: np.ndarray,
    normalized: bytes,
    bounds: np.ndarray,
) -> np.ndarray:
    """Return the sentence start offsets in ``normalized``, plus the end of the last sentence.

    ``normalized`` holds the lowercased bytes at ``nonspace_indices``.
    """
    is_terminator = byte_classes == _STOP
    is_terminator[1:] |= is_terminator[:-1] & (byte_classes[1:] == _CLOSER)
    is_boundary = byte_classes == _BREAK
    is_boundary[1:] |= is_terminator[:-1] & (byte_classes[1:] == _BLANK)
    is_start = np.zeros(len(nonspace_indices) + 1, bool)
    is_start[
        nonspace_indices.searchsorted(np.append(np.flatnonzero(is_boundary), bounds))
    ] = True
    for pattern in _CJK_TERMINATORS:
        is_start[[match.end() for match in pattern.finditer(normalized)]] = True
    return np.flatnonzero(is_start)


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    first_per_doc = spans.filter(~col("is_echo"))
    shared_spans = materialize(
        first_per_doc.groupBy("hash", "check")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("documents"))
        .filter("documents > 1")
        .drop("documents")
    )
    cross_doc_repeats = lookup_join(
        first_per_doc, shared_spans, ["hash", "check"]
    ).filter("id != first_id")
    columns = "id", "start", "end"
    return cross_doc_repeats.select(*columns).union(
        spans.filter("is_echo").select(*columns)
    )


def _merge_spans(spans: DataFrame, min_bytes: int) -> DataFrame:
    """Merge overlapping or adjacent spans per document, dropping ranges under ``min_bytes``."""
    window = Window.partitionBy("id").orderBy("start")
    prev_max_end = F.max("end").over(window.rangeBetween(Window.unboundedPreceding, -1))
    size = col("end") - col("start")
    return (
        spans.withColumn("is_apart", col("start") > prev_max_end)
        .withColumn("stretch", count_if("is_apart").over(window))
        .groupBy("id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .filter(size >= min_bytes)
        .groupBy(col("id").alias("key"))
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("removed"),
            F.sum(size).alias("n_bytes"),
        )
    )


def _remove_ranges(text: str, removal: Column) -> Column:
    def concat_remaining(data: Column) -> Column:
        starts = array_prepend(removal["removed"]["end"], 0)
        ends = array_append(removal["removed"]["start"], F.length(data))
        segments = zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )
        return array_join(segments.cast("array<string>"), "")

    return when(removal.isNull(), col(text)).otherwise(
        let(sanitize_text(text).cast("binary"), concat_remaining)
    )
