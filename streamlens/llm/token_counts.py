"""Count tokens for corpus budgeting without storing the tokens themselves."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length
from sentencepiece import SentencePieceProcessor

from streamlens.llm.arrays import row_sums, iter_text_slices
from streamlens.llm.frames import repartition_if_small, sanitize_text
from streamlens.llm.tokenizer_files import (
    load_tokenizer,
    read_file,
    split_at_safe_boundaries,
    get_word_pattern,
)
from streamlens.llm.workers import prepare_workers

# Segments are deduplicated within each slice, so repeated ones are encoded only once.
_ARROW_BATCH_BYTES = 11 << 20
_SLICE_BYTES = 12 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 512,
    batch_bytes: int = 64 << 10,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each row.

    ``tokenizer_path`` points to a Hugging Face tokenizers ``.json`` file or a SentencePiece
    ``.model``. Counts match the library exactly, with no special tokens added and no truncation
    or padding.

    An Arrow UDF splits the texts at boundaries that no token can span, encodes the segments in
    batches of about ``batch_bytes``, and returns only the total counts. Encoder memory usage is
    therefore independent of text length. Texts are encoded whole if the tokenizer has no known
    safe boundary. No shuffle is required.

    Null and empty texts have zero bytes and zero tokens. Duplicate rows each get their own count.
    """
    prepare_workers(docs.sparkSession, _ARROW_BATCH_BYTES)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        read_file(docs.sparkSession, tokenizer_path)
    )
    counter_cls = (
        _SentencePieceCounter
        if tokenizer_path.endswith(".model")
        else _JsonTokenCounter
    )

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counter = _load_counter(counter_cls, broadcast_tokenizer.value)
        batches = (texts[rows] for rows in iter_text_slices(texts, _SLICE_BYTES))
        return pa.array(
            np.concatenate([_count(counter, batch, batch_bytes) for batch in batches])
        )

    count_columns = {
        "n_bytes": octet_length(sanitize_text(text_column)).cast("long"),
        "n_tokens": token_count(sanitize_text(text_column)),
    }
    return (
        repartition_if_small(docs)
        .withColumns(count_columns)
        .withColumn("over_limit", col("n_tokens") > limit)
    )


class _JsonTokenCounter:
    def __init__(self, content: bytes) -> None:
        self.can_cut = get_word_pattern(json.loads(content)) is not None
        self._tokenizer = load_tokenizer(content)

    def lengths(self, texts: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(map(len, encodings), np.int64)


class _SentencePieceCounter:
    can_cut = False

    def __init__(self, content: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=content)

    def lengths(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(map(len, self._model.encode(texts, num_threads=1)), np.int64)


_TokenCounter = _JsonTokenCounter | _SentencePieceCounter


@lru_cache(maxsize=2)
def _load_counter(kind: type[_TokenCounter], content: bytes) -> _TokenCounter:
    return kind(content)


def _count(counter: _TokenCounter, texts: pa.Array, batch_bytes: int) -> np.ndarray:
    def count_in_batches(strings: pa.Array) -> np.ndarray:
        batches = (
            strings[rows].to_numpy(False)
            for rows in iter_text_slices(strings, batch_bytes)
        )
        return np.concatenate([counter.lengths(batch.tolist()) for batch in batches])

    if not counter.can_cut:
        return count_in_batches(texts)
    segments, offsets = split_at_safe_boundaries(texts)
    return row_sums(
        count_in_batches(segments.dictionary)[segments.indices.to_numpy()], offsets
    )
