"""Batched random projections and dense region search for :mod:`streamlens.llm.embedding_dedup`."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from streamlens.llm.arrays import from_lists

KEY_BITS = 48
NO_BALL = -1

# Vectors and hyperplanes are quantized to integers at this scale. Their dot products are then
# exact, so a vector gets the same key in every task regardless of summation order.
_GRID = 1 << 16


def normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize finite, nonzero vectors into matrix rows, zero-padding the shorter ones."""
    values, offsets = from_lists(vectors)
    sizes = np.diff(offsets)
    rows = np.zeros((len(sizes), sizes.max(initial=1)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass(frozen=True)
class SortPassConfig:
    """The number of sort passes and the key prefix length that defines a *run* (an LSH bucket)."""

    count: int
    run_bits: int
    seed: int

    @classmethod
    def plan(
        cls, n_rows: int, window: int, threshold: float, miss_rate: float, seed: int
    ) -> SortPassConfig:
        """Size runs to average half a window, with enough passes to meet ``miss_rate``."""
        run_bits = min(
            max(1, math.ceil(math.log2(2 * max(n_rows, 1) / window))), KEY_BITS
        )
        collision_prob = (1 - math.acos(threshold) / math.pi) ** run_bits
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), run_bits, seed
        )

    def keys(self, unit_vectors: np.ndarray, pass_index: int) -> np.ndarray:
        """Return each row's LSH key for a pass, with one sign bit per random hyperplane."""
        planes = np.random.default_rng([self.seed, pass_index]).normal(
            size=(unit_vectors.shape[1], KEY_BITS)
        )
        sign_bits = np.rint(unit_vectors * _GRID) @ np.rint(planes * _GRID) > 0
        return sign_bits @ (1 << np.arange(KEY_BITS))

    def runs(self, keys: np.ndarray) -> np.ndarray:
        return keys >> (KEY_BITS - self.run_bits)

    def all_runs(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each row's run id for every pass."""
        return np.stack(
            [self.runs(self.keys(unit_vectors, i)) for i in range(self.count)], axis=1
        )


@dataclass(frozen=True)
class DenseBalls:
    """Dense regions of the embedding space, each a ball whose radius is half the threshold angle.

    By the triangle inequality, any two vectors in the same ball meet the similarity threshold.
    """

    centres: np.ndarray
    groups: np.ndarray
    least_cosine: float

    @classmethod
    def find(
        cls,
        unit_vectors: np.ndarray,
        groups: np.ndarray,
        threshold: float,
        crowd: float,
    ) -> DenseBalls:
        """Greedily select balls that contain at least ``crowd`` rows of a sample."""
        min_cosine = math.cos(math.acos(threshold) / 2) + 1e-12
        adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
            groups[:, None] == groups
        )
        centres, seed_rows = [], []
        while (support := adjacency.sum(axis=1)).max(initial=0) >= crowd:
            seed_rows.append(support.argmax())
            members = np.flatnonzero(adjacency[seed_rows[-1]])
            total = unit_vectors[members].sum(axis=0)
            centres.append(total / np.linalg.norm(total))
            adjacency[:, members] = False
        return cls(
            np.reshape(centres, (-1, unit_vectors.shape[1])),
            groups[seed_rows],
            min_cosine,
        )

    def locate(self, unit_vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the index of the first ball containing each row, or ``NO_BALL``."""
        if not len(self.centres):
            return np.full(len(unit_vectors), NO_BALL)
        n_dims = min(unit_vectors.shape[1], self.centres.shape[1])
        cosines = unit_vectors[:, :n_dims] @ self.centres[:, :n_dims].T
        inside = (cosines >= self.least_cosine) & (groups[:, None] == self.groups)
        return np.where(inside.any(axis=1), inside.argmax(axis=1), NO_BALL)
