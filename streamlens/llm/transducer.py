"""A memory-mapped, minimal acyclic finite-state transducer (FST) from words to token id sequences.

Words share states for common prefixes, and for common suffixes that emit the same ids
(Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential
Transducers", 2001).

The file is a flat array of little-endian 32-bit integers: the start state and the arc count; the
arc keys, ``256 * state + byte``, in ascending order; the arc targets; the offsets of the arc
outputs; and the outputs themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np

from streamlens.llm.arrays import lengths_to_offsets, ranges, row_sums

# Sentinel appended to each word so that its final output is also stored on an arc. UTF-8 never
# uses this byte.
_END_OF_WORD = 0xFF
_MAX_STATES = 1 << 23

TokenIds = tuple[int, ...]
Arc = tuple[int, TokenIds, int]


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer that maps exactly these words to their ids."""
    states: dict[tuple[Arc, ...], int] = {(): 0}
    # Unfrozen states along the most recent word. Each arc holds the output prefix common to all
    # words reachable through it, measured from the start of the word.
    path: list[list[Arc]] = [[]]

    def freeze_suffix(word: bytes, depth: int) -> None:
        """Freeze states deeper than ``depth``, hoisting common output so equivalent ones merge."""
        while len(path) > depth + 1:
            arcs = path.pop()
            prefix = _common_output_prefix(arcs)
            residual_arcs = tuple(
                (byte, output[len(prefix) :], target) for byte, output, target in arcs
            )
            path[-1].append(
                (
                    word[len(path) - 1],
                    prefix,
                    states.setdefault(residual_arcs, len(states)),
                )
            )

    previous_word = b""
    for word in sorted(entries):
        freeze_suffix(previous_word, len(commonprefix([previous_word, word])))
        path.extend([] for _ in range(len(word) + 1 - len(path)))
        path[-1].append((_END_OF_WORD, tuple(entries[word]), 0))
        previous_word = word
    freeze_suffix(previous_word, 0)
    start_state = states.setdefault(tuple(path[0]), len(states))
    if len(states) > _MAX_STATES:
        raise ValueError(
            f"the lexicon needs more than {_MAX_STATES} states; give it fewer words"
        )

    arcs = sorted(
        (256 * state + byte, target, output)
        for state_arcs, state in states.items()
        for byte, output, target in state_arcs
    )
    keys, targets, outputs = zip(*arcs) if arcs else ((), (), ())
    output_offsets = lengths_to_offsets(np.fromiter(map(len, outputs), np.int64))
    output_ids = [token_id for output in outputs for token_id in output]
    return np.array(
        [start_state, len(arcs), *keys, *targets, *output_offsets, *output_ids], "<i4"
    ).tobytes()


def _common_output_prefix(arcs: Sequence[Arc]) -> TokenIds:
    return (
        arcs[0][1]
        if len(arcs) == 1
        else commonprefix([output for _, output, _ in arcs])
    )


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str) -> None:
        buffer = np.asarray(np.memmap(path, "<i4", "r"))
        self._start, self.arc_count = buffer[:2].tolist()
        section_offsets = [self.arc_count, 2 * self.arc_count, 3 * self.arc_count + 1]
        self._keys, self._targets, self._bounds, self._outputs = np.split(
            buffer[2:], section_offsets
        )

    def lookup(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up a ragged array of words, advancing all of them by one byte per step.

        Returns a mask of known words, their token ids and offsets. Unknown words have no ids.
        """
        n_words = len(offsets) - 1
        input_bytes = np.insert(data, offsets[1:], _END_OF_WORD)
        input_offsets = offsets + np.arange(n_words + 1)
        traversed_arcs = np.zeros(len(input_bytes), np.int32)
        accepted = np.zeros(len(input_bytes), bool)

        positions = input_offsets[:-1] if self.arc_count else input_offsets[:0]
        states = np.full(n_words, self._start, np.int32)
        while len(positions):
            lookup_keys = 256 * states + input_bytes[positions]
            arc_indices = np.minimum(
                self._keys.searchsorted(lookup_keys), self.arc_count - 1
            )
            traversed_arcs[positions] = arc_indices
            accepted[positions] = has_arc = self._keys[arc_indices] == lookup_keys
            is_active = has_arc & (input_bytes[positions] != _END_OF_WORD)
            positions = positions[is_active] + 1
            states = self._targets[arc_indices[is_active]]

        is_known = accepted[input_offsets[1:] - 1]
        path_lengths = np.diff(input_offsets) * is_known
        arcs = traversed_arcs[ranges(input_offsets[:-1], path_lengths)]
        output_lengths = self._bounds[arcs + 1] - self._bounds[arcs]
        ids = self._outputs[ranges(self._bounds[arcs], output_lengths)]
        return (
            is_known,
            ids,
            lengths_to_offsets(
                row_sums(output_lengths, lengths_to_offsets(path_lengths))
            ),
        )
