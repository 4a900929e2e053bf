"""The rules of a byte-level BPE vocabulary, applied to a batch of words at a time."""

from __future__ import annotations

import heapq
import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamlens.llm.arrays import (
    from_strings,
    list_offsets,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    run_offsets,
    to_lists,
    to_strings,
)
from streamlens.llm.tokenizer_files import (
    WORD_END_PATTERN,
    load_tokenizer,
    get_word_pattern,
)
from streamlens.llm.words import build_byte_class_table, classify_bytes

# Prefix that marks a special token. UTF-8 never uses this byte, so it cannot collide with a word.
_SPECIAL = b"\xfe"
# Batched merging takes one step per byte of the longest word, so longer words merge individually.
_MAX_BATCHED_BYTES = 48
# Fast path: at most one leading space or newline, then ASCII without apostrophes, or Latin and
# Cyrillic letters that are stable across Unicode versions. Byte classes alone can split these.
_PLAIN_PIECE = r"^[ \n]?[!-&(-~À-ÖØ-öø-įı-žЀ-џ]+$"
_LETTER, _DIGIT, _SPACE, _NEWLINE = 1, 2, 3, 4
_PLAIN_BYTE_CLASSES = build_byte_class_table(
    rb"[A-Za-z\x80-\xff]", rb"[0-9]", rb" ", rb"\n"
)


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


class Vocabulary:
    """Applies the pre-tokenization and BPE merge rules from a Hugging Face tokenizers JSON file.

    Only a few arrays from the file are retained, so it is cheap to broadcast and keep in memory.
    """

    def __init__(self, content: bytes) -> None:
        config = json.loads(content)
        model = config["model"]
        pattern = get_word_pattern(config)
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or pattern is None
            or any(map(model.get, unsupported_options))
        ):
            raise ValueError(
                "only plain byte-level BPE, with or without word ends, is supported"
            )
        tokenizer = load_tokenizer(content)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._has_word_ends = pattern == WORD_END_PATTERN

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_texts = sorted(special_tokens, key=len, reverse=True)
        self._special_ids = {
            _SPECIAL + text.encode(): token_id
            for text, token_id in special_tokens.items()
        }
        special_pattern = "|".join(map(re.escape, self._special_texts)) or "(?!)"
        self._around_specials = re.compile(f"({special_pattern})").split

        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array([vocab[char] for char in _byte_alphabet()])
        self._final_ids = np.array(
            [vocab[char + word_suffix] for char in _byte_alphabet()]
        )
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64
        ).reshape(-1, 3)
        self._merged = rules[:, 2]
        self._never = len(rules)
        pairs = np.append(rules[:, 0] << 32 | rules[:, 1], np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs, kind="stable")
        self._pairs = pairs[self._ranks]

    def split(self, segments: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text segment into normalized words, as bytes."""
        is_plain = pc.match_substring_regex(segments, _PLAIN_PIECE).to_numpy(
            zero_copy_only=False
        )
        for special_token in self._special_texts:
            is_plain &= ~pc.match_substring(segments, special_token).to_numpy(
                zero_copy_only=False
            )
        fallback_words = [
            self._split_intricate(text)
            for text in segments.filter(~is_plain).to_pylist()
        ]
        return _interleave(
            is_plain, self._split_plain(segments.filter(is_plain)), fallback_words
        )

    def _split_plain(self, segments: pa.Array) -> pa.ListArray:
        if self._has_word_ends:
            segments = pc.utf8_lower(pc.ascii_ltrim_whitespace(segments))
        data, offsets = from_strings(segments)
        byte_classes = classify_bytes(data, _PLAIN_BYTE_CLASSES)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_classes[1:] != byte_classes[:-1]) & (
            byte_classes[:-1] != _SPACE
        )
        if self._has_word_ends:
            is_boundary[:-1] |= byte_classes == _DIGIT
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_lists(
            to_strings(data, boundaries).cast(pa.large_binary()),
            boundaries.searchsorted(offsets),
        )

    def _split_intricate(self, text: str) -> list[str | bytes]:
        """Split with the tokenizers library, whose Unicode tables may differ from Python's."""
        words: list[str | bytes] = []
        for index, part in enumerate(self._around_specials(text)):
            if index % 2:
                words.append(_SPECIAL + part.encode())
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._has_word_ends else part
            )
            spans = self._splitter.pre_tokenize_str(normalized)
            words.extend(normalized[start:end] for _, (start, end) in spans)
        return words

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to the words from :meth:`split` and return each word's token ids."""
        data, offsets = from_strings(words)
        needs_fallback = (np.diff(offsets) > _MAX_BATCHED_BYTES) | (
            data[offsets[:-1]] == _SPECIAL[0]
        )
        fallback_ids = [
            self._merge_one(word) for word in words.filter(needs_fallback).to_pylist()
        ]
        batched_ids = self._merge_together(*from_strings(words.filter(~needs_fallback)))
        return _interleave(~needs_fallback, batched_ids, fallback_ids)

    def _merge_one(self, word: bytes) -> list[int]:
        if word in self._special_ids:
            return [self._special_ids[word]]
        symbols = [
            *self._inner_ids[list(word[:-1])].tolist(),
            int(self._final_ids[word[-1]]),
            -1,
        ]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def get_merge_candidate(pos: int) -> tuple[int, int]:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]] if pos >= 0 else -1
            return self._rank_of.get(pair, self._never), pos

        heap = sorted(map(get_merge_candidate, range(len(word))))
        while heap[0][0] != self._never:
            rank, pos = heapq.heappop(heap)
            if (rank, pos) != get_merge_candidate(pos):
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            heapq.heappush(heap, get_merge_candidate(prev_pos[pos]))
            heapq.heappush(heap, get_merge_candidate(pos))
        return [symbol for symbol in symbols if symbol >= 0]

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _merge_together(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Run vectorized BPE, merging each active word's leftmost lowest-rank pair per step."""
        word_starts = offsets[:-1]
        lengths = np.diff(offsets)
        result = np.zeros(len(data), np.int32)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = self._never

        active_words = np.arange(len(lengths))
        while len(active_words):
            rows = offsets_to_row_indices(offsets)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != self._never
            keep_mask = can_merge[rows]
            finished_words = active_words[~can_merge]
            active_words = active_words[can_merge]
            result[ranges(word_starts[finished_words], lengths[finished_words])] = (
                symbols[~keep_mask]
            )

            candidates = np.flatnonzero(keep_mask & (ranks == min_ranks[rows]))
            pos = candidates[run_offsets(rows[candidates])[:-1]]
            symbols[pos] = self._merged[ranks[pos]]
            ranks[pos] = self._never
            left = pos[pos > offsets[rows[pos]]]
            right = pos[pos + 2 < offsets[rows[pos] + 1]]
            ranks[left - 1] = self._rank(symbols[left - 1], symbols[left])
            ranks[right] = self._rank(symbols[right], symbols[right + 2])
            keep_mask[pos + 1] = False
            lengths[active_words] -= 1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            offsets = lengths_to_offsets(lengths[active_words])
        return to_lists(
            result[ranges(word_starts, lengths)], lengths_to_offsets(lengths)
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._never
        )


def _interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: list
) -> pa.Array:
    """Take values in order from ``true_values`` where ``mask`` is set, else ``false_values``."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays(
        [true_values, pa.array(false_values, true_values.type)]
    ).take(indices)


class Decoder:
    """Decodes token ids to text as specified by a Hugging Face tokenizers JSON file."""

    def __init__(self, content: bytes) -> None:
        config = json.loads(content)
        self._restores_bytes = config["decoder"] is not None
        if self._restores_bytes and config["decoder"]["type"] != "ByteLevel":
            raise ValueError("only the byte-level decoder, or none, is supported")
        char_to_byte = {ord(char): value for value, char in enumerate(_byte_alphabet())}

        def token_to_bytes(text: str) -> bytes:
            if self._restores_bytes:
                return text.translate(char_to_byte).encode("latin-1")
            return text.encode()

        id_to_bytes = {
            token_id: token_to_bytes(text)
            for text, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes.update(
            {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        )
        self._tokens = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )
        self._exists = self._tokens.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, sequences: pa.ListArray) -> pa.StringArray:
        """Decode each sequence of token ids to text, skipping null and unknown ids."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        offsets = list_offsets(sequences)
        is_known = self._exists[np.clip(ids, -1, len(self._exists) - 1)]
        tokens = to_lists(
            self._tokens.take(ids[is_known]), lengths_to_offsets(is_known)[offsets]
        )
        if not self._restores_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())
