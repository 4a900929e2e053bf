"""Detect and remove benchmark contamination in a corpus using only built-in Spark functions.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
benchmark item is split into n-grams of ``width`` words; a shorter item forms a single n-gram.

The n-gram hashes are broadcast and joined map-side against each document's sliding windows. Only
the candidate matches are shuffled, then verified against the n-gram text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from streamlens.llm.frames import (
    ascii_lower,
    let,
    row_key,
    repartition_if_small,
    sanitize_text,
    with_lookup_columns,
    anti_join,
)
from streamlens.operators.lookups import lookup_join
from streamlens.storage import materialize, materialize_with_metrics

NGRAM_SIZE = 10
# Larger benchmarks are split into hash buckets of this size, with one corpus scan per bucket.
MAX_BROADCAST_HASHES = 8_000_000

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Long texts are split into overlapping blocks so that window rows don't carry the full text.
_BLOCK_WORDS = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Report which words of each document are covered by a ``benchmark`` n-gram.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Returns the id, ``n_words``, ``n_hit``
    (words covered by any match), ``spans`` (maximal ranges of matched words, as zero-based
    ``start`` and exclusive ``end``), the sorted matching ``item_ids``, and ``contaminated``.

    Null and empty texts have no words and match nothing as benchmark items. An item with a null id
    still matches but is omitted from ``item_ids``. Rows are deduplicated by id and text; ids may
    be null.
    """
    report = _build_contamination_report(docs, benchmark, width, id_column, text)
    report_columns = (
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
        (col("n_hit") > 0).alias("contaminated"),
    )
    return report.select(col("key.id").alias(id_column), *report_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return rows not flagged by :func:`find_contamination` unchanged, including duplicates."""
    report = _build_contamination_report(docs, benchmark, width, id_column, text)
    contaminated_keys = materialize(report.filter("n_hit > 0").select("key"))
    return anti_join(docs, row_key(id_column, text), contaminated_keys)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return all rows with matched words and their trailing separators removed from the text.

    Texts without a match, including nulls, are unchanged.
    """
    report = _build_contamination_report(docs, benchmark, width, id_column, text)
    contaminated_spans = materialize(report.filter("n_hit > 0").select("key", "spans"))
    leading_separators = regexp_extract(sanitize_text(text), f"^[{_SEPARATORS}]*", 0)
    tokens = regexp_extract_all(
        sanitize_text(text), lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )

    def remove_spans(spans: Column, words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        gaps = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return concat(leading_separators, array_join(flatten(gaps), ""))

    def build_columns(match: Column) -> dict[str, Column]:
        cleaned_text = let(tokens, lambda words: remove_spans(match["spans"], words))
        return {text: when(match.isNull(), col(text)).otherwise(cleaned_text)}

    return with_lookup_columns(
        docs, row_key(id_column, text), contaminated_spans, build_columns
    )


def _build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, width: int, id_column: str, text: str
) -> DataFrame:
    if width < 1:
        raise ValueError("an n-gram needs at least one word")
    ngrams, metrics = materialize_with_metrics(
        _extract_benchmark_ngrams(benchmark, width),
        count=count("*"),
        widths=collect_set("width"),
    )
    texts = repartition_if_small(docs).select(
        row_key(id_column, text).alias("key"), col(text).alias("text")
    )
    windows = _build_sliding_windows(
        _split_word_blocks(texts, width), sorted(metrics["widths"]) or [width]
    )
    num_buckets = max(1, math.ceil(metrics["count"] / MAX_BROADCAST_HASHES))
    scans = (
        _find_candidate_windows(
            windows, ngrams.filter(pmod("hash", lit(num_buckets)) == n)
        )
        for n in range(num_buckets)
    )
    candidates = reduce(DataFrame.union, map(materialize, scans))

    items_by_ngram = ngrams.groupBy("gram").agg(
        collect_set("item_id").alias("item_ids")
    )
    matches = lookup_join(
        candidates.filter(isnotnull("gram")), materialize(items_by_ngram), ["gram"]
    )
    positions = sequence("start", col("start") + col("width") - 1)
    matched_positions = matches.select(
        "key", "n_words", "item_ids", explode(positions).alias("position")
    )
    return (
        matched_positions.unionByName(
            candidates.select("key", "n_words"), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            sort_array(collect_set("position")).alias("positions"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("n_hit", size("positions").cast("long"))
        .withColumn("spans", let(col("positions"), _consecutive_runs))
    )


def _extract_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    blocks = _split_word_blocks(
        benchmark.select(col("item_id").alias("key"), "text"), width
    )
    windows = _build_sliding_windows(blocks, [least(lit(width), "n_words")])
    is_complete = (col("width") > 0) & (col("start") + col("width") <= col("n_words"))
    ngram = array_join("window", " ").alias("gram")
    return windows.filter(is_complete).select(
        col("key").alias("item_id"), "width", "hash", ngram
    )


def _split_word_blocks(texts: DataFrame, width: int) -> DataFrame:
    """Split each text into one or more blocks of ``words``, each with its offset in ``first``."""

    def split_blocks(words: Column) -> Column:
        offsets = sequence(lit(0), greatest(size(words) - 1, lit(0)), lit(_BLOCK_WORDS))
        return transform(
            offsets,
            lambda offset: struct(
                size(words).alias("n_words"),
                offset.alias("first"),
                F.slice(words, offset + 1, _BLOCK_WORDS + width - 1).alias("words"),
            ),
        )

    words = regexp_extract_all(
        ascii_lower(sanitize_text("text")), lit(f"[^{_SEPARATORS}]+"), 0
    )
    return texts.select("key", inline(let(words, split_blocks)))


def _build_sliding_windows(
    blocks: DataFrame, widths: Sequence[int | Column]
) -> DataFrame:
    """Build a ``window`` of each width at every ``start``, truncated at the end of the text.

    A text with no words produces an empty window.
    """
    last_offset = greatest(least(size("words"), lit(_BLOCK_WORDS)) - 1, lit(0))
    return (
        blocks.withColumn("width", explode(array(*map(lit, widths))))
        .withColumn("step", explode(sequence(lit(0), last_offset)))
        .withColumn("start", col("first") + col("step"))
        .withColumn("window", F.slice("words", col("step") + 1, col("width")))
        .select(
            "key",
            "n_words",
            "start",
            "width",
            "window",
            xxhash64("window").alias("hash"),
        )
    )


def _find_candidate_windows(windows: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return the windows whose hash appears in ``ngrams``, with their text as ``gram``.

    Each text's first window is always included, so uncontaminated texts need no second scan.
    """
    hashes = ngrams.select("hash", lit(True).alias("is_listed")).distinct()
    ngram = when(col("is_listed"), array_join("window", " ")).alias("gram")
    is_complete = col("start") + col("width") <= col("n_words")
    return (
        windows.join(broadcast(hashes), "hash", "left")
        .withColumn("is_listed", col("is_listed") & is_complete)
        .filter(col("is_listed") | (col("start") == 0))
        .select("key", "n_words", "start", "width", ngram)
    )


def _consecutive_runs(positions: Column) -> Column:
    """Merge consecutive values in sorted ``positions`` into ``[start, end)`` ranges."""
    next_positions = transform(positions, lambda position: position + 1)
    return zip_with(
        array_except(positions, next_positions),
        array_except(next_positions, positions),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
