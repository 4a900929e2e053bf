"""A linear-chain conditional random field (CRF) that tags each token as toxic or non-toxic.

A tag sequence's score is the sum of the feature weights of its toxic tokens, plus a ``coupling``
weight for each pair of adjacent toxic tokens. With two tags and non-toxic boundaries, any other
transition scores reduce to this form. A token's features are its word, its prefixes, its suffix,
and the previous and next words.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamlens.llm.arrays import (
    from_strings,
    mix64,
    ranges,
    offsets_to_row_indices,
    to_strings,
)
from streamlens.llm.words import ALPHANUMERIC, Words, hash_strings, pack_bytes

_PREFIX_BYTES = (8, 7, 6, 5, 4, 3)
_SUFFIX_BYTES = 3
# Feature matrix columns. The last two are context features for the next and previous tokens.
STEMS = slice(1 + len(_PREFIX_BYTES))
_OWN = slice(-2)
_ON_NEXT = -2
_ON_PREVIOUS = -1
MISSING_FEATURE = 0

_NUM_FEATURE_SLOTS = 1 << 20
_MAX_SCORE = 30


@dataclass(frozen=True)
class Tokens:
    """A batch of tokenized texts, with one row of hashed ``features`` per distinct word."""

    words: Words
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = Words.of(_replace_unicode_punctuation(texts), ALPHANUMERIC)
        lowercased = pc.utf8_lower(words.distinct)
        data, offsets = from_strings(lowercased)
        hashes = hash_strings(lowercased)
        lengths = np.diff(offsets)
        prefixes = [
            pack_bytes(data, offsets[:-1], n * (lengths >= n)) for n in _PREFIX_BYTES
        ]
        suffix_lengths = np.minimum(lengths, _SUFFIX_BYTES)
        columns = [
            hashes,
            *prefixes,
            pack_bytes(data, offsets[1:] - suffix_lengths, suffix_lengths),
            hashes,
            hashes,
        ]
        values = np.stack(columns, axis=1)
        salted = mix64(mix64(values) + np.arange(len(columns), dtype=np.uint64))
        return cls(words, np.where(values == MISSING_FEATURE, values, salted))

    def slots(self) -> np.ndarray:
        """Return each feature's index in the weight vector."""
        return (self.features % _NUM_FEATURE_SLOTS).astype(np.int32)

    def chain(self) -> np.ndarray:
        """Return all word codes, with a -1 separator before, between and after the texts."""
        return np.insert(self.words.codes, self.words.offsets, -1)

    def places(self) -> np.ndarray:
        """Return each word's position in :meth:`chain`."""
        return (
            np.arange(len(self.words.codes))
            + offsets_to_row_indices(self.words.offsets)
            + 1
        )


def _replace_unicode_punctuation(texts: pa.Array) -> pa.Array:
    """Replace U+0080-00BF, U+2000-203F and U+3000-303F with spaces, preserving byte offsets."""
    data, offsets = from_strings(texts)
    starts = np.flatnonzero(data >= 0xC2)
    is_three_byte_punct = np.isin(data[starts], (0xE2, 0xE3)) & (
        data[starts + 1] == 0x80
    )
    cleaned = data.copy()
    cleaned[ranges(starts, 2 * (data[starts] == 0xC2) + 3 * is_three_byte_punct)] = ord(
        " "
    )
    return to_strings(cleaned, offsets)


def forward_backward(
    scores: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each token, and each adjacent pair, is toxic.

    A score of negative infinity forces a token to be non-toxic, so it separates two texts.
    """
    odds = np.exp(np.minimum(scores, _MAX_SCORE, dtype=np.float64))
    transition = np.exp(coupling)
    forward = odds * _messages(odds, transition)
    backward = _messages(odds[::-1], transition)[::-1]
    left = forward[:-1]
    right = odds[1:] * backward[1:]
    unary = forward * backward
    pairwise = transition * left * right
    return unary / (1 + unary), pairwise / (1 + left + right + pairwise)


def _messages(odds: np.ndarray, transition: float) -> np.ndarray:
    """Compute forward messages: the factor by which preceding tokens scale each token's odds."""
    return _scan_messages(transition * odds, np.ones_like(odds), odds)


def _scan_messages(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the input to each step of ``m -> (a * m + b) / (c * m + 1)``, starting from 1.

    Two steps compose into one of the same form, so this prefix scan recursively halves the chain
    instead of iterating over it.
    """
    values = np.ones_like(a)
    if len(a) < 2:
        return values
    if len(a) % 2:
        values[:-1] = _scan_messages(a[:-1], b[:-1], c[:-1])
        values[-1] = (a[-2] * values[-2] + b[-2]) / (c[-2] * values[-2] + 1)
        return values
    (a1, a2), (b1, b2), (c1, c2) = ((x[0::2], x[1::2]) for x in (a, b, c))
    scale = 1 / (c2 * b1 + 1)
    even = _scan_messages(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    values[0::2], values[1::2] = even, (a1 * even + b1) / (c1 * even + 1)
    return values


@dataclass(frozen=True)
class TrainingBatch:
    """A mini-batch of labeled texts for one gradient step."""

    slots: np.ndarray
    chain: np.ndarray
    tags: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, tags: np.ndarray) -> TrainingBatch:
        return cls(
            tokens.slots(), tokens.chain(), np.insert(tags, tokens.words.offsets, False)
        )


class CrfTagger:
    """A CRF tagger with one weight per feature slot, followed by the bias and the coupling."""

    _BIAS, _COUPLING = -2, -1

    def __init__(self) -> None:
        self.weights = np.zeros(_NUM_FEATURE_SLOTS + 2, np.float32)

    @classmethod
    def fit(
        cls, batches: Sequence[TrainingBatch], steps: int, learning_rate: float = 1.0
    ) -> CrfTagger:
        """Maximize the likelihood of the tags with AdaGrad, cycling through ``batches``."""
        tagger = cls()
        num_toxic = sum(batch.tags.sum() for batch in batches)
        num_non_toxic = sum((~batch.tags).sum() for batch in batches)
        tagger.weights[cls._BIAS] = (
            np.log(num_toxic / num_non_toxic) if num_toxic else -_MAX_SCORE
        )
        squared_grad_sums = np.ones_like(tagger.weights)
        for batch in itertools.islice(
            itertools.cycle(batches), steps if num_toxic else 0
        ):
            slots, grad = tagger.gradient(batch)
            squared_grad_sums[slots] += grad * grad
            tagger.weights[slots] -= (
                learning_rate * grad / np.sqrt(squared_grad_sums[slots])
            )
        return tagger

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each word is toxic, in input order."""
        return self._infer(tokens.slots(), tokens.chain())[0][tokens.places()]

    def gradient(self, batch: TrainingBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return weight indices (possibly repeated) and their negative log-likelihood gradients."""
        slots = batch.slots
        chain = batch.chain
        tags = batch.tags
        unary, pairwise = self._infer(slots, chain)
        error = unary - tags

        def sum_by_word(codes: np.ndarray, errors: np.ndarray) -> np.ndarray:
            return np.bincount(codes + 1, errors, len(slots) + 1)[1:]

        feature_grads = np.empty(slots.shape, np.float32)
        feature_grads[:, _OWN] = sum_by_word(chain, error)[:, None]
        feature_grads[:, _ON_NEXT] = sum_by_word(chain[:-1], error[1:])
        feature_grads[:, _ON_PREVIOUS] = sum_by_word(chain[1:], error[:-1])
        grad = np.zeros_like(self.weights)
        np.add.at(grad, slots.ravel(), feature_grads.ravel())
        grad[MISSING_FEATURE] = 0
        grad[self._BIAS] = error.sum()
        grad[self._COUPLING] = pairwise.sum() - (tags[:-1] & tags[1:]).sum()
        active_slots = np.append(slots, [self._BIAS, self._COUPLING])
        return active_slots, grad[active_slots]

    def _infer(
        self, slots: np.ndarray, chain: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = self.weights[slots]
        scores = np.append(
            weights[:, _OWN].sum(axis=1) + self.weights[self._BIAS], -np.inf
        )[chain]
        scores[1:] += np.append(weights[:, _ON_NEXT], 0)[chain[:-1]]
        scores[:-1] += np.append(weights[:, _ON_PREVIOUS], 0)[chain[1:]]
        return forward_backward(scores, float(self.weights[self._COUPLING]))
