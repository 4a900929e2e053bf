"""Toxicity scoring and toxic span detection with a word-level conditional random field (CRF).

The CRF (:mod:`~streamlens.llm.crf`) is trained on a bounded sample of labelled texts and then
broadcast. The forward-backward algorithm computes each word's marginal probability of being toxic.
Consecutive high-probability words form the toxic spans, and a logistic regression maps the summed
probabilities to a document score. Scoring is one scan without a shuffle, and reads only the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    avg,
    broadcast,
    col,
    inline,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from streamlens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    iter_text_slices,
    to_lists,
)
from streamlens.llm.crf import TrainingBatch, CrfTagger, Tokens
from streamlens.llm.frames import repartition_if_small, sanitize_text
from streamlens.llm.token_labels import tags_from_labels, tags_from_spans
from streamlens.llm.words import byte_to_char_positions
from streamlens.llm.workers import prepare_workers
from streamlens.storage import materialize

_TRAINING_BATCH_BYTES = 48 << 10
_MIN_STEPS, _EPOCHS = 200, 2
_PREDICTION_SCHEMA = "struct<score: double, spans: array<struct<start: int, end: int, confidence: double>>>"
_RIDGE, _NEWTON_STEPS = 0.5, 25


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level CRF ``tagger`` and logistic regression coefficients (``curve``) for scoring."""

    tagger: CrfTagger
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        is_toxic: np.ndarray,
        weights: np.ndarray,
        spans: pa.ListArray | None = None,
    ) -> ToxicityModel:
        tokens = Tokens.of(texts)
        if spans is None:
            tags = tags_from_labels(tokens, is_toxic)
        else:
            tags = tags_from_spans(texts, tokens, spans)
        offsets = tokens.words.offsets
        training_batches = [
            TrainingBatch.of(
                Tokens.of(texts[rows]), tags[offsets[rows.start] : offsets[rows.stop]]
            )
            for rows in iter_text_slices(texts, _TRAINING_BATCH_BYTES)
        ]
        tagger = CrfTagger.fit(
            training_batches, max(_MIN_STEPS, _EPOCHS * len(training_batches))
        )
        token_batches = (Tokens.of(texts[rows]) for rows in iter_text_slices(texts))
        features = [
            _compute_document_features(tagger.marginals(batch), batch.words.offsets)
            for batch in token_batches
        ]
        return cls(
            tagger,
            _fit_logistic_regression(np.concatenate(features), is_toxic, weights),
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens.of(texts)
        words = tokens.words
        marginals = self.tagger.marginals(tokens)
        scores = _sigmoid(
            _compute_document_features(marginals, words.offsets) @ self.curve
        )

        toxic_indices = np.flatnonzero(marginals >= 0.5)
        rows = offsets_to_row_indices(words.offsets)[toxic_indices]
        span_starts = np.flatnonzero(np.diff(toxic_indices + rows, prepend=-2) > 1)
        span_offsets = np.append(span_starts, len(toxic_indices))
        rows = rows[span_starts]
        first_words = toxic_indices[span_starts]
        last_words = toxic_indices[span_offsets[1:] - 1]
        fields = {
            "start": byte_to_char_positions(texts, rows, words.starts[first_words]),
            "end": byte_to_char_positions(
                texts, rows, words.starts[last_words] + words.sizes()[last_words]
            ),
            "confidence": row_sums(marginals[toxic_indices], span_offsets)
            / np.diff(span_offsets),
        }
        spans = pa.record_batch(fields).to_struct_array()
        spans_by_text = to_lists(
            spans, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        )
        return pa.record_batch(
            {"score": scores, "spans": spans_by_text}
        ).to_struct_array()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 10 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on ``docs`` joined by id to ``labels``, whose ``toxic`` column is 0 or 1.

    If ``labels`` also has ``spans`` (zero-based character offsets ``start`` and exclusive ``end``),
    they provide the token labels. Otherwise token labels are inferred from the document labels.

    Sampling is by text hash. The sample has at most ``max_documents`` whole texts and ``max_bytes``
    bytes, with both limits split evenly between the classes; sample weights restore the true toxic
    rate. Null labels and ids are ignored. Identical texts are deduplicated and labelled toxic if
    any duplicate is. Without toxic examples, the model predicts every text as non-toxic.
    """
    has_spans = "spans" in labels.columns
    label_fields = [
        col("toxic").cast("boolean").alias("toxic"),
        *(["spans"] if has_spans else []),
    ]
    annotations_df = (
        labels.dropna(subset="toxic")
        .select(id_column, struct(*label_fields))
        .toDF("id", "mark")
    )
    texts_df = docs.select(id_column, sanitize_text(text_column)).toDF("id", "text")
    texts_df = texts_df.withColumn("lot", xxhash64("text"))
    labelled_df = texts_df.select("id", "lot", octet_length("text").alias("size")).join(
        annotations_df, "id"
    )
    deduplicated_df = materialize(
        labelled_df.groupBy("lot", "size").agg(
            F.min("id").alias("id"), F.max("mark").alias("mark")
        )
    )

    class_samples = [
        _sample_by_label(deduplicated_df, toxic, max_documents // 2, max_bytes // 2)
        for toxic in (False, True)
    ]
    sampled_df = deduplicated_df.join(
        broadcast(class_samples[0].union(class_samples[1])), "lot"
    )
    examples_df = texts_df.join(broadcast(sampled_df), ["id", "lot"]).dropDuplicates(
        ["lot"]
    )
    sample = examples_df.select("lot", "text", "mark.*").toArrow()
    sample = sample.sort_by("lot").take(
        np.random.default_rng(0).permutation(len(sample))
    )

    is_toxic = sample["toxic"].to_numpy().astype(bool)
    toxic_rate = deduplicated_df.agg(
        zeroifnull(avg(col("mark.toxic").cast("int")))
    ).first()[0]
    class_sizes = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    weights = len(sample) * np.where(is_toxic, toxic_rate, 1 - toxic_rate) / class_sizes
    spans = sample["spans"].combine_chunks() if has_spans else None
    return ToxicityModel.fit(sample["text"].combine_chunks(), is_toxic, weights, spans)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the toxic ``spans`` to each row.

    Each span has zero-based character offsets ``start`` and exclusive ``end``, and a ``confidence``
    equal to the mean probability of its words. Texts are never truncated. A null or empty text has
    no spans and scores like a text with no toxic words. Duplicate rows each get their own score.
    """
    prediction = _predict_toxicity(docs, model, text_column)
    return repartition_if_small(docs).withColumns(
        {"score": prediction["score"], "spans": prediction["spans"]}
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    # Spark would push a plain filter, and with it the scoring UDF, below the repartition.
    prediction = _predict_toxicity(docs, model, text_column)
    non_toxic_rows = array_repeat(
        struct("*"), (prediction["score"] < threshold).cast("int")
    )
    return repartition_if_small(docs).select(inline(non_toxic_rows))


def _predict_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str
) -> Column:
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.judge(texts[rows])
                for rows in iter_text_slices(texts)
            ]
        )

    return toxicity(sanitize_text(text_column))


def _sample_by_label(
    df: DataFrame, toxic: bool, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return the lowest text hashes (``lot``) with this label, within the row and byte limits."""
    candidates_df = (
        df.filter(col("mark.toxic") == toxic).orderBy("lot").limit(max_documents)
    )
    sampled_hashes = []
    for text_hash, size in candidates_df.select("lot", "size").collect():
        if size <= max_bytes:
            sampled_hashes.append(text_hash)
            max_bytes -= size
    return df.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(sampled_hashes, pa.int64())})
    )


def _compute_document_features(
    marginals: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return an intercept and log1p of the expected toxic word count and percentage, per text."""
    expected_counts = row_sums(marginals, offsets)
    percent = 100 * expected_counts / (np.diff(offsets) + 1)
    return np.stack(
        [np.ones_like(expected_counts), np.log1p(expected_counts), np.log1p(percent)],
        axis=1,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, always adding one empty non-toxic text."""
    features = np.concatenate(
        [features, _compute_document_features(np.zeros(0), np.zeros(2, np.int64))]
    )
    is_toxic = np.append(is_toxic, False)
    weights = np.append(weights, 1)
    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - is_toxic)) + _RIDGE * coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities)) @ features
        )
        coefficients -= np.linalg.solve(
            hessian + _RIDGE * np.eye(len(coefficients)), gradient
        )
    return coefficients
