"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification.

Each document is represented by its set of ``width``-word shingles, split on ASCII whitespace and
with A-Z lowercased. Documents are linked if the Jaccard similarity of their sets meets a threshold.

1. A single scan computes each document's band keys and odd sketch, a parity bitmap of its MinHash
   signature (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using
   Odd Sketches", 2014). Documents with identical shingle sets are deduplicated.
2. Documents that share a band key are candidates. The popcount of the XOR of two bitmaps
   estimates their similarity, and candidates that pass this filter are clustered.
3. Only the texts of clustered documents are shuffled, and links are verified on the full sets.

There are no false positives. With the defaults, the false negative rate is about one in 100,000
for pairs exactly at the threshold, and far lower for more similar pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from streamlens.llm.arrays import (
    rebatch_by_text_size,
    from_strings,
    mix64,
    lengths_to_offsets,
    ranges,
    row_sums,
    iter_text_slices,
    to_lists,
)
from streamlens.llm.classes import duplicates, find_exact_duplicates
from streamlens.llm.frames import (
    semi_join,
    deduplicate_by_id,
    repartition_if_small,
    sanitize_text,
    with_lookup_columns,
    anti_join,
)
from streamlens.llm.linking import find_spanning_edges
from streamlens.llm.words import NON_WHITESPACE, Words, hash_strings
from streamlens.llm.workers import prepare_workers
from streamlens.operators.graph import connected_components
from streamlens.storage import materialize

# A task compares at most about two blocks of this size at a time.
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 4 << 20

# The sketch filter rejects estimates more than this many standard errors below the threshold.
_STANDARD_ERRORS = 6
# Any large odd number serves as the base of the shingle hash.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_SCHEMA = (
    "id long, n_bytes long, n_shingles long, digest long, checksum long, bands array<long>, "
    "sketch binary"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations. ``percent`` is the Jaccard similarity threshold."""

    width: int = 5
    percent: int = 75
    bands: int = 48
    samples_per_band: int = 5
    sketch_bits: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.width, self.bands, self.samples_per_band) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent at most 100")
        if self.sketch_bits < 64 or self.sketch_bits % 64:
            raise ValueError("sketch_bits must be a multiple of 64")

    @property
    def samples(self) -> int:
        return self.bands * self.samples_per_band

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order, with offsets."""
        words = Words.of(texts, NON_WHITESPACE)
        # Pad each text so that one shorter than the shingle width still yields a single shingle.
        padding = self.width - 1
        hashes = hash_strings(words.distinct)[words.codes]
        padded_hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
        windows = np.zeros(max(len(padded_hashes) - padding, 0), np.uint64)
        for i in range(self.width):
            windows *= _HASH_BASE
            windows += padded_hashes[i : i + len(windows)]

        lengths = np.diff(words.offsets)
        counts = np.minimum(lengths, np.maximum(lengths - padding, 1))
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        shingles = mix64(windows[ranges(starts, counts)])
        offsets = lengths_to_offsets(counts)
        for start, end in itertools.pairwise(offsets):
            shingles[start:end].sort()
        is_new = shingles != np.roll(shingles, 1)
        is_new[offsets[:-1][counts > 0]] = True
        return shingles[is_new], lengths_to_offsets(row_sums(is_new, offsets))

    def sample(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one MinHash signature per set, with each sample hashed together with its index."""
        nonempty = np.flatnonzero(np.diff(offsets))
        factors = (
            np.random.default_rng(self.seed).integers(1 << 32, size=self.samples) | 1
        )
        values = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        minima = np.zeros((len(offsets) - 1, self.samples), np.uint64)
        for i, factor in enumerate(factors.astype(np.uint32)):
            np.multiply(values, factor, out=permuted)
            minima[nonempty, i] = np.minimum.reduceat(permuted, offsets[nonempty])
        return mix64(minima | np.arange(self.samples, dtype=np.uint64) << np.uint64(32))

    def fold(self, signatures: np.ndarray) -> np.ndarray:
        """Build the odd sketch of each signature by flipping one bit per sample."""
        bits = (signatures % self.sketch_bits).astype(np.int64)
        flat_indices = bits + self.sketch_bits * np.arange(len(signatures))[:, None]
        flips = np.bincount(
            flat_indices.ravel(), minlength=len(signatures) * self.sketch_bits
        )
        return (
            np.packbits(flips & 1).view(np.uint64).reshape(-1, self.sketch_bits // 64)
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of sketch pairs. Shared samples cancel in the XOR."""
        odd_fraction = np.bitwise_count(left ^ right).sum(axis=1) / self.sketch_bits
        parity_bias = np.maximum(1 - 2 * odd_fraction, 1 / self.sketch_bits)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = self.shingle_sets(batch["text"])
            signatures = self.sample(shingles, offsets)
            bands = (
                signatures.reshape(-1, self.samples_per_band).sum(axis=1).view(np.int64)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_bytes": np.diff(from_strings(batch["text"])[1]),
                    "n_shingles": np.diff(offsets),
                    "digest": row_sums(shingles.view(np.int64), offsets),
                    "checksum": row_sums(mix64(shingles).view(np.int64), offsets),
                    "bands": to_lists(bands, self.bands * np.arange(len(offsets))),
                    "sketch": pa.array(
                        [row.tobytes() for row in self.fold(signatures)], pa.binary()
                    ),
                }
            )

    def sketch_test(
        self, rows: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        sketches = (
            from_strings(rows["sketch"])[0].view(np.uint64).reshape(len(rows), -1)
        )
        threshold = self.percent / 100
        cutoff = threshold - _STANDARD_ERRORS * math.sqrt(
            threshold * (1 - threshold) / self.samples
        )
        return (
            lambda left, right: self.estimate(sketches[left], sketches[right]) >= cutoff
        )

    def exact_test(
        self, rows: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        sketch_filter = self.sketch_test(rows)
        sets: list[np.ndarray] = []
        for text_slice in iter_text_slices(rows["text"]):
            shingles, offsets = self.shingle_sets(rows["text"][text_slice])
            sets.extend(np.split(shingles, offsets[1:-1]))

        def is_similar(first: int, second: int) -> bool:
            merged = np.concatenate([sets[first], sets[second]])
            merged.sort(kind="stable")
            intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
            return 100 * intersection_size >= self.percent * (
                len(merged) - intersection_size
            )

        def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = sketch_filter(left, right)
            candidates = np.flatnonzero(is_match)
            is_match[candidates] = list(
                map(is_similar, left[candidates], right[candidates])
            )
            return is_match

        return are_similar


def find_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A
    text shorter than the shingle width is a single shingle. Rows with a null or blank text, or a
    null id, never match and are kept. Rows are deduplicated by id, keeping the maximum text value.
    Texts are compared in full, regardless of length.
    """
    sketches = _build_sketches(
        deduplicate_by_id(docs, id_column, col(text)), scheme, id_column, text
    )

    def build_columns(duplicate: Column) -> dict[str, Column]:
        component = coalesce(duplicate["component"], "id")
        return {"component_id": component, "kept": duplicate.isNull()}

    duplicate_docs = sketches.duplicates()
    report = with_lookup_columns(
        sketches.table.select("id", "n_shingles"),
        col("id"),
        duplicate_docs,
        build_columns,
    )
    return report.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row, with all columns, per document kept by :func:`find_near_duplicates`."""
    docs = deduplicate_by_id(docs, id_column, col(text))
    return anti_join(
        docs,
        col(id_column),
        _build_sketches(docs, scheme, id_column, text).duplicates(),
    )


def _build_sketches(
    docs: DataFrame, scheme: MinHash, id_column: str, text: str
) -> _Sketches:
    prepare_workers(docs.sparkSession)
    columns = col(id_column).cast("long").alias("id"), sanitize_text(text).alias("text")
    table = materialize(
        repartition_if_small(docs)
        .select(*columns)
        .mapInArrow(scheme.describe, _SKETCH_SCHEMA)
    )
    return _Sketches(scheme, docs.select(*columns), table)


@dataclass(frozen=True)
class _Sketches:
    scheme: MinHash
    texts: DataFrame
    table: DataFrame

    def duplicates(self) -> DataFrame:
        eligible_docs = self.table.filter("id IS NOT NULL AND n_shingles > 0")
        exact_duplicates = find_exact_duplicates(eligible_docs, ["digest", "checksum"])
        unique_docs = anti_join(eligible_docs, col("id"), exact_duplicates)
        return duplicates(
            self._confirmed(self._families(unique_docs)), exact_duplicates
        )

    def _families(self, unique_docs: DataFrame) -> DataFrame:
        """Return the candidates that pass the sketch filter, with their cluster id as ``group``."""
        buckets = unique_docs.select(
            explode("bands").alias("group"),
            "id",
            lit(1 / BLOCK_DOCUMENTS).alias("load"),
            lit(0).alias("standing"),
        )
        edges = find_spanning_edges(
            buckets, unique_docs.select("id", "sketch"), self.scheme.sketch_test
        )
        # Rank by degree: a document that matches in many bands is near the centre of its cluster.
        endpoints = edges.select(explode(array("src", "dst")).alias("id"))
        degrees = endpoints.groupBy("id").agg(count("*").alias("standing"))
        return materialize(
            degrees.join(connected_components(edges).toDF("id", "least"), "id", "left")
            .join(unique_docs.select("id", "n_bytes", "sketch"), "id")
            .withColumn("group", coalesce("least", "id"))
        )

    def _confirmed(self, clusters: DataFrame) -> DataFrame:
        texts = semi_join(
            self.texts, col("id"), clusters.withColumnRenamed("id", "key")
        )
        payloads = materialize(texts.join(clusters.select("id", "sketch"), "id"))
        load = greatest(lit(1 / BLOCK_DOCUMENTS), col("n_bytes") / BLOCK_BYTES)
        members = clusters.select(
            "group", "id", "standing", least(load, lit(1)).alias("load")
        )
        return find_spanning_edges(members, payloads, self.scheme.exact_test)
