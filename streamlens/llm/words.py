"""Vectorised word tokenisation of a batch of texts, with no Python loop over the words."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from streamlens.llm.arrays import from_strings, to_strings

_SEPARATOR = 0


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of the first pattern it matches, or 0 if none."""
    numbered = list(enumerate(patterns, 1))
    return bytes(
        next(
            (n for n, pattern in numbered if re.match(pattern, bytes([value]))),
            _SEPARATOR,
        )
        for value in range(256)
    )


def classify_bytes(data: np.ndarray, class_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(class_table), np.uint8)


_ALPHANUMERIC = rb"[0-9A-Za-z\x80-\xff]"
_NOT_BLANK = rb"[^\x20\x09-\x0d]"

# A word is a maximal run of bytes of the same class.
NON_WHITESPACE = build_byte_class_table(_NOT_BLANK)
ALPHANUMERIC = build_byte_class_table(_ALPHANUMERIC)
WITH_PUNCTUATION = build_byte_class_table(_ALPHANUMERIC, _NOT_BLANK)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order and with A-Z lower-cased.

    ``codes`` index the ``distinct`` words, and ``offsets`` delimit each text's codes. ``starts``
    are the words' byte positions in the concatenated texts.
    """

    distinct: pa.LargeStringArray
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes) -> Words:
        data, bounds = from_strings(texts)
        byte_classes = classify_bytes(data, class_table)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_start[bounds] = True
        is_start[:-1] &= byte_classes != _SEPARATOR
        word_bounds = np.flatnonzero(is_start)
        separators = "".join(
            chr(value) for value in range(128) if class_table[value] == _SEPARATOR
        )
        words = pc.ascii_lower(
            pc.ascii_rtrim(to_strings(data, word_bounds), separators)
        )
        encoded = words.dictionary_encode()
        offsets = np.searchsorted(word_bounds, bounds)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets, word_bounds[:-1]
        )

    def sizes(self) -> np.ndarray:
        """Return the byte length of every word, in order."""
        return pc.binary_length(self.distinct).to_numpy()[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64)


def pack_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each of the given ranges of at most eight bytes into one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
    return windows[starts] & masks[lengths]


def byte_to_char_positions(
    texts: pa.Array, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Convert byte ``positions`` in the concatenated texts to character offsets within ``rows``."""
    data, bounds = from_strings(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    skipped = continuations.searchsorted(positions) - continuations.searchsorted(
        bounds[rows]
    )
    return (positions - bounds[rows] - skipped).astype(np.int32)
