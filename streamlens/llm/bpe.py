"""BPE encoding and decoding of a corpus, using a precomputed lexicon of frequent words.

The lexicon is a minimal acyclic transducer that is memory-mapped on the executors. It is only an
optimization: words not in it fall back to byte-level BPE merges. Both paths produce exactly the
same ids as the tokenizers library, with no added tokens, truncation or padding.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size

from streamlens.llm.arrays import (
    iter_balanced_slices,
    rebatch_by_text_size,
    from_strings,
    list_offsets,
    offsets_to_row_indices,
    iter_text_slices,
    to_lists,
)
from streamlens.llm.frames import (
    find_count_threshold,
    repartition_if_small,
    sanitize_text,
)
from streamlens.llm.tokenizer_files import read_file, split_at_safe_boundaries
from streamlens.llm.transducer import Transducer, compile_transducer
from streamlens.llm.vocabulary import Decoder, Vocabulary
from streamlens.llm.workers import prepare_workers
from streamlens.storage import Location, materialize, create_scratch_dir

_DECODED_IDS_PER_SLICE = 1 << 19


def count_words(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Pre-tokenize ``docs`` and return each distinct ``word`` with its total ``count``."""
    prepare_workers(docs.sparkSession)
    vocabulary = _broadcast_tokenizer(docs.sparkSession, Vocabulary, tokenizer_path)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            chunks, _ = split_at_safe_boundaries(batch["text"])
            chunk_words = vocabulary.value.split(chunks.dictionary)
            words = chunk_words.flatten().dictionary_encode()
            weights = np.bincount(chunks.indices.to_numpy())[
                offsets_to_row_indices(list_offsets(chunk_words))
            ]
            counts = np.bincount(words.indices.to_numpy(), weights).astype(np.int64)
            yield pa.record_batch(
                {"word": words.dictionary.cast(pa.binary()), "count": counts}
            )

    texts = repartition_if_small(docs).select(sanitize_text(text).alias("text"))
    partial_counts = texts.mapInArrow(count_per_batch, "word binary, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def compile_lexicon(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str | None = None,
    max_words: int = 100_000,
    min_count: int = 16,
    text: str = "text",
) -> str:
    """Compile the frequent words in ``docs`` into a transducer file and return its path.

    The lexicon contains at most ``max_words`` words, each occurring at least ``min_count`` times;
    words tied at the cutoff are all excluded. Without ``output_dir``, the file lasts only until
    the application ends. It can be reused for any corpus, but only with the same tokenizer.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(read_file(spark, tokenizer_path))
    counts = materialize(
        count_words(docs, tokenizer_path, text).filter(col("count") >= min_count)
    )
    frequent_words = counts.filter(
        col("count") >= find_count_threshold(counts, max_words)
    ).select("word")
    words = frequent_words.toArrow()["word"].combine_chunks()
    entries = dict(zip(words.to_pylist(), vocabulary.merge(words).to_pylist()))
    lexicon_dir = (
        Location(spark, output_dir) if output_dir else create_scratch_dir(spark)
    )
    lexicon_file = lexicon_dir / f"lexicon-{uuid.uuid4().hex}.fst"
    lexicon_file.create_bytes(compile_transducer(entries))
    return lexicon_file.uri()


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    lexicon_path: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, adding ``token_ids`` and ``n_tokens`` columns.

    ``tokenizer_path`` points to a byte-level BPE in the JSON format of the tokenizers library.
    If no ``lexicon_path`` from :func:`compile_lexicon` is given, a lexicon is first compiled from
    ``docs``. Only word counts are shuffled, never document text.

    Text is never truncated; null and empty strings produce no ids. A special token's literal text
    is encoded as that token. Duplicate rows are preserved and each is encoded.
    """
    return _with_token_ids(docs, tokenizer_path, lexicon_path, text, decodes=False)


def round_trip(
    docs: DataFrame,
    tokenizer_path: str,
    lexicon_path: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Run :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    return _with_token_ids(docs, tokenizer_path, lexicon_path, text, decodes=True)


def decode(
    encoded_docs: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, including special tokens.

    A vocabulary with a byte-level decoder restores the original text; one without a decoder
    joins tokens with spaces. Null and unknown ids are skipped, and a null or empty list decodes
    to an empty string.
    """
    prepare_workers(encoded_docs.sparkSession)
    decoder = _broadcast_tokenizer(encoded_docs.sparkSession, Decoder, tokenizer_path)

    @arrow_udf("string")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return _decode(token_ids, decoder.value)

    return encoded_docs.withColumn("decoded", decode_batch(ids_col))


def _with_token_ids(
    docs: DataFrame,
    tokenizer_path: str,
    lexicon_path: str | None,
    text: str,
    decodes: bool,
) -> DataFrame:
    spark = docs.sparkSession
    prepare_workers(spark)
    vocabulary = _broadcast_tokenizer(spark, Vocabulary, tokenizer_path)
    decoder = _broadcast_tokenizer(spark, Decoder, tokenizer_path) if decodes else None
    lexicon_path = lexicon_path or compile_lexicon(docs, tokenizer_path, text=text)
    spark.sparkContext.addFile(lexicon_path)
    lexicon_name = lexicon_path.rpartition("/")[2]

    # Wrap the ids in a struct, or they would be recomputed for every Python UDF that reads them.
    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        lexicon = Transducer(SparkFiles.get(lexicon_name))
        ids = pa.concat_arrays(
            [
                _encode(texts[rows], vocabulary.value, lexicon)
                for rows in iter_text_slices(texts)
            ]
        )
        decoded = (
            _decode(ids, decoder.value) if decoder else pa.nulls(len(ids), pa.string())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    encoded = encode_batch(sanitize_text(text))
    outputs = {
        "token_ids": encoded["ids"],
        "n_tokens": size(encoded["ids"]).cast("long"),
    }
    return repartition_if_small(docs).withColumns(
        outputs | ({"decoded": encoded["decoded"]} if decodes else {})
    )


def _broadcast_tokenizer(
    spark: SparkSession, tokenizer_cls: type[Vocabulary | Decoder], tokenizer_path: str
) -> Broadcast:
    return spark.sparkContext.broadcast(tokenizer_cls(read_file(spark, tokenizer_path)))


def _decode(token_ids: pa.ListArray, decoder: Decoder) -> pa.StringArray:
    slices = iter_balanced_slices(list_offsets(token_ids), _DECODED_IDS_PER_SLICE)
    return pa.concat_arrays([decoder.decode(token_ids[rows]) for rows in slices])


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Transducer
) -> pa.ListArray:
    """Encode each distinct word once, then reassemble the ids per chunk and per document."""
    chunks, offsets = split_at_safe_boundaries(texts)
    chunk_words = vocabulary.split(chunks.dictionary)
    words = chunk_words.flatten().dictionary_encode()

    is_known, *lookup_result = lexicon.lookup(*from_strings(words.dictionary))
    fallback_ids = vocabulary.merge(words.dictionary.filter(~is_known))
    indices = np.where(
        is_known, np.arange(len(is_known)), len(is_known) + np.cumsum(~is_known) - 1
    )
    ids_by_word = pa.concat_arrays([to_lists(*lookup_result), fallback_ids]).take(
        indices[words.indices.to_numpy()]
    )

    ids_by_chunk = _concat_list_runs(ids_by_word, list_offsets(chunk_words))
    return _concat_list_runs(ids_by_chunk.take(chunks.indices), offsets)


def _concat_list_runs(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets`` into one list."""
    return to_lists(lists.flatten(), list_offsets(lists)[offsets])
