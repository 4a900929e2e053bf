"""Score documents by masked pseudo-likelihood, using a model trained on the whole corpus.

A token is a run of letters and digits, or of punctuation, with A-Z lowercased. The most frequent
tokens get their own symbol in a :mod:`~streamlens.llm.window_network`; the rest share symbols
based on a hash of their suffix. With the token itself masked,

    P(token | context) = P(symbol | neighbouring symbols) * count(token) / count(symbol)

and a document's score is the sum of its tokens' log probabilities (Salazar et al., "Masked
Language Model Scoring", 2020). Counts are exact and cover every token in the corpus. Counts of
frequent tokens are broadcast, while the long tail stays in a DataFrame joined during scoring.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    try_divide,
    xxhash64,
    zeroifnull,
)

from streamlens.llm.arrays import (
    rebatch_by_text_size,
    from_lists,
    from_strings,
    mix64,
    lengths_to_offsets,
    row_sums,
    to_lists,
)
from streamlens.llm.frames import (
    find_count_threshold,
    repartition_if_small,
    sanitize_text,
)
from streamlens.llm.window_network import NetworkConfig, Trainer, WindowNetwork
from streamlens.llm.words import WITH_PUNCTUATION, Words, hash_strings, pack_bytes
from streamlens.llm.workers import prepare_workers
from streamlens.storage import materialize

# Each token is identified by a hash whose low bits encode its suffix bucket.
_NUM_SUFFIXES = 512
_SUFFIX_BYTES = 3
# Weights are averaged in this many shards, first within groups of tasks and then across groups.
_WEIGHT_PARTS, _TASKS_PER_TEAM = 64, 1024


@dataclass(frozen=True)
class _Lexicon:
    """The frequent ``tokens`` in ascending order, with per-symbol counts in ``totals``."""

    tokens: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def lookup(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens not in the lexicon."""
        symbols = len(self.totals) - _NUM_SUFFIXES + tokens % _NUM_SUFFIXES
        counts = np.zeros_like(tokens)
        indices = self.tokens.searchsorted(tokens)
        hits = np.flatnonzero(indices < len(self.tokens))
        hits = hits[self.tokens[indices[hits]] == tokens[hits]]
        symbols[hits], counts[hits] = (
            self.symbols[indices[hits]],
            self.counts[indices[hits]],
        )
        return symbols.astype(np.int32), counts


@dataclass(frozen=True)
class MaskedModel:
    """A trained network and its corpus token counts. ``tail`` holds tokens not in the lexicon."""

    shape: NetworkConfig
    weights: np.ndarray
    lexicon: Broadcast[_Lexicon]
    tail: DataFrame


def train_masked_model(
    docs: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    phase_ratios: Sequence[int] = (1, 3),
    epochs: int = 1,
    learning_rate: float = 0.3,
    max_listed: int = 250_000,
    seed: int = 0,
    text: str = "text",
) -> MaskedModel:
    """Count every token in ``docs`` and train a masked language model for ``epochs`` epochs.

    Documents are split across consecutive phases in proportion to ``phase_ratios``. In each phase,
    every task trains a replica of the network on its partition, and the replicas are averaged; a
    short first phase aligns their hidden units. ``max_listed`` caps the number of broadcast token
    counts, and has no effect on scores once it exceeds the number of symbols.
    """
    if config.symbols <= _NUM_SUFFIXES:
        raise ValueError(f"the network needs more than {_NUM_SUFFIXES} symbols")
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = repartition_if_small(docs).select(sanitize_text(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    is_frequent = col("count") >= find_count_threshold(counts, max_listed)
    lexicon = _build_lexicon(counts, counts.filter(is_frequent), config)
    lexicon_bc = spark.sparkContext.broadcast(lexicon)

    weights = WindowNetwork.from_counts(config, lexicon.totals, seed).weights
    bucket = pmod(xxhash64("text"), lit(sum(phase_ratios)))
    phases = (
        list(itertools.pairwise(itertools.accumulate(phase_ratios, initial=0))) * epochs
    )
    for phase, (low, high) in enumerate(phases, 1):
        phase_texts = texts.filter(bucket.between(low, high - 1))
        weights = _train_phase(
            phase_texts,
            lexicon_bc,
            WindowNetwork(config, weights),
            learning_rate / phase,
            seed,
        )
    return MaskedModel(config, weights, lexicon_bc, counts.filter(~is_frequent))


def score_documents(
    docs: DataFrame, model: MaskedModel, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the id, ``n_tokens``, ``log_likelihood`` and ``perplexity`` for each row.

    ``log_likelihood`` is summed over the whole text, in nats, and ``perplexity`` is
    ``exp(-log_likelihood / n_tokens)``. Unseen tokens get a count of 1. A null or blank text has
    no tokens, a log-likelihood of 0 and a null perplexity. Duplicate rows are scored separately,
    and ids may be null.
    """
    prepare_workers(docs.sparkSession)
    config, lexicon_bc = model.shape, model.lexicon
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(config, weights_bc.value)
        for batch in rebatch_by_text_size(batches):
            words, tokens = _tokenize(batch["text"])
            symbols, counts = lexicon_bc.value.lookup(tokens)
            emission_log_probs = np.log(
                np.maximum(counts, 1) / lexicon_bc.value.totals[symbols]
            )
            sequence = symbols[words.codes]
            is_tail = (counts == 0)[words.codes]
            log_probs = network.log_probabilities(
                config.contexts(sequence, words.offsets), sequence
            )
            tail_offsets = lengths_to_offsets(row_sums(is_tail, words.offsets))
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_tokens": np.diff(words.offsets),
                    "partial": row_sums(
                        log_probs + emission_log_probs[words.codes], words.offsets
                    ),
                    "tail": to_lists(tokens[words.codes[is_tail]], tail_offsets),
                }
            )

    rows = (
        repartition_if_small(docs)
        .select(id_column, sanitize_text(text))
        .toDF("id", "text")
    )
    schema = f"id {rows.dtypes[0][1]}, n_tokens long, partial double, tail array<long>"
    indexed = rows.mapInArrow(score_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    scored = materialize(indexed)
    # Tail tokens were scored with a count of 1. They are all rare, so this join has no hot keys.
    corrections = (
        scored.select("row", explode("tail").alias("token"))
        .join(model.tail.filter("count > 1"), "token")
        .groupBy("row")
        .agg(F.sum(ln("count")).alias("correction"))
    )
    log_likelihood = col("partial") + zeroifnull("correction")
    return scored.join(corrections, "row", "left").select(
        col("id").alias(id_column),
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        exp(-try_divide(log_likelihood, "n_tokens")).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the tokens of ``texts`` and the hash of each distinct token."""
    words = Words.of(texts, WITH_PUNCTUATION)
    data, offsets = from_strings(words.distinct)
    sizes = np.minimum(np.diff(offsets), _SUFFIX_BYTES)
    suffix_buckets = mix64(pack_bytes(data, offsets[1:] - sizes, sizes)) % _NUM_SUFFIXES
    return words, (hash_strings(words.distinct) * _NUM_SUFFIXES + suffix_buckets).view(
        np.int64
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words, tokens = _tokenize(batch["text"])
        yield pa.record_batch({"token": tokens, "count": np.bincount(words.codes)})


def _build_lexicon(
    counts: DataFrame, frequent_counts: DataFrame, config: NetworkConfig
) -> _Lexicon:
    table = frequent_counts.toArrow().sort_by("token")
    tokens = table["token"].to_numpy()
    frequencies = table["count"].to_numpy()
    top_indices = np.argsort(-frequencies, kind="stable")[
        : config.symbols - _NUM_SUFFIXES
    ]
    symbols = config.symbols - _NUM_SUFFIXES + tokens % _NUM_SUFFIXES

    # Start every symbol at a count of 1 to reserve probability mass for unseen tokens.
    totals = np.ones(config.symbols, np.int64)
    for suffix, count in (
        counts.groupBy(pmod("token", lit(_NUM_SUFFIXES))).sum("count").collect()
    ):
        totals[suffix - _NUM_SUFFIXES] += count
    np.subtract.at(totals, symbols[top_indices], frequencies[top_indices])
    symbols[top_indices] = np.arange(len(top_indices))
    totals[: len(top_indices)] = frequencies[top_indices]
    return _Lexicon(tokens, symbols, frequencies, totals)


def _train_phase(
    texts: DataFrame,
    lexicon_bc: Broadcast[_Lexicon],
    network: WindowNetwork,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train one replica per partition and return their mean weights, weighted by token count."""
    config = network.shape
    weights_bc = texts.sparkSession.sparkContext.broadcast(network.weights)
    bounds = np.linspace(0, len(network.weights), _WEIGHT_PARTS + 1).astype(np.int64)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(WindowNetwork(config), learning_rate, seed)
        # A plain copy would keep the unpickled dtype, which makes NumPy scatters many times slower.
        trainer.network.weights[:] = weights_bc.value
        for batch in rebatch_by_text_size(batches):
            words, tokens = _tokenize(batch["text"])
            sequence = lexicon_bc.value.lookup(tokens)[0][words.codes]
            trainer.learn(config.contexts(sequence, words.offsets), sequence)
        if trainer.examples:
            sums = to_lists(
                trainer.network.weights * np.float64(trainer.examples), bounds
            )
            counts = np.full(_WEIGHT_PARTS, trainer.examples)
            yield pa.record_batch(
                {"part": np.arange(_WEIGHT_PARTS), "seen": counts, "sums": sums}
            )

    schema = "part long, seen long, sums array<double>"
    task_group = floor(spark_partition_id() / _TASKS_PER_TEAM)
    task_sums = texts.mapInArrow(train_partition, schema).withColumn("team", task_group)
    group_sums = task_sums.groupBy("part", "team").applyInArrow(_sum_batches, schema)
    shards = (
        group_sums.groupBy("part")
        .applyInArrow(_sum_batches, schema)
        .toArrow()
        .sort_by("part")
    )
    if not len(shards):
        return network.weights
    sums, _ = from_lists(shards["sums"].combine_chunks())
    return (sums / shards["seen"][0].as_py()).astype(np.float32)


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the example counts and weighted sums of one shard, one batch at a time."""
    n_examples, sums = 0, 0.0
    for batch in batches:
        n_examples += batch["seen"].to_numpy().sum()
        sums += from_lists(batch["sums"])[0].reshape(len(batch), -1).sum(axis=0)
    yield pa.record_batch(
        {"part": batch["part"][:1], "seen": [n_examples], "sums": [sums]}
    )
