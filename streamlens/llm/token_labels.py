"""Derive token-level labels from annotated spans, or infer them from document-level labels."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from streamlens.llm.arrays import list_offsets, offsets_to_row_indices, run_offsets
from streamlens.llm.crf import MISSING_FEATURE, STEMS, Tokens
from streamlens.llm.words import byte_to_char_positions

# A cue must be at least this many times as frequent in toxic texts as in non-toxic ones.
_MIN_LIFT = 6
# A toxic text counts as covered once it has this many cues.
_CUES_PER_TEXT = 3
# A cue's gain must exceed what one text can contribute, and reach this share of full coverage.
_MIN_GAIN = _CUES_PER_TEXT + 1
_MIN_GAIN_SHARE = 0.002
# Significance threshold, in nats, for cues that the set cover does not select.
_MIN_LOG_LIKELIHOOD_RATIO = 14


def tags_from_spans(texts: pa.Array, tokens: Tokens, spans: pa.ListArray) -> np.ndarray:
    """Tag the words that overlap a span, given as ``start`` and ``end`` character offsets."""
    words, flat_spans = tokens.words, spans.flatten()
    rows = offsets_to_row_indices(words.offsets)
    span_rows = offsets_to_row_indices(list_offsets(spans))
    starts = rows << 32 | byte_to_char_positions(texts, rows, words.starts)
    ends = rows << 32 | byte_to_char_positions(
        texts, rows, words.starts + words.sizes()
    )
    start_indices = ends.searchsorted(
        span_rows << 32 | flat_spans.field("start").to_numpy(), "right"
    )
    end_indices = starts.searchsorted(
        span_rows << 32 | flat_spans.field("end").to_numpy()
    )
    size = len(rows) + 1
    overlap_counts = np.cumsum(
        np.bincount(start_indices, minlength=size)
        - np.bincount(end_indices, minlength=size)
    )
    return overlap_counts[:-1] > 0


def tags_from_labels(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Tag the words in toxic texts that match a *cue*: a word or prefix associated with toxicity.

    Cues are first selected by greedy set cover over the toxic texts. Additional cues must be
    significant across many distinct texts, so a rare word that only happens to occur in one toxic
    text, or in its duplicates, is not tagged. Each word is counted at most once per text.
    """
    codes = tokens.words.codes
    rows = offsets_to_row_indices(tokens.words.offsets)
    pairs = np.sort(rows << 32 | codes)
    text_ids, word_ids = np.divmod(pairs[run_offsets(pairs)[:-1]], 1 << 32)
    in_toxic = is_toxic[text_ids]
    if in_toxic.all() or not in_toxic.any():
        return np.zeros(len(codes), bool)

    min_gain = max(_MIN_GAIN, _MIN_GAIN_SHARE * _CUES_PER_TEXT * is_toxic.sum())
    stems = _find_candidate_stems(
        tokens.features[:, STEMS], word_ids[in_toxic], word_ids[~in_toxic], min_gain
    )
    text_ids = text_ids[in_toxic]
    word_ids = word_ids[in_toxic]
    is_cue = _greedy_set_cover(stems, text_ids, min_gain)

    # Fingerprint each text by its cues so that duplicate texts count only once.
    fingerprints = np.zeros(len(is_toxic), np.uint64)
    np.add.at(fingerprints, text_ids[is_cue], tokens.features[word_ids[is_cue], 0])
    toxic_rate = in_toxic.mean()
    for stem in stems:
        toxic_count = len(
            np.unique(fingerprints[text_ids[stem.uses[~is_cue[stem.uses]]]])
        )
        has_min_lift = toxic_count >= _MIN_LIFT * stem.by_chance
        if (
            has_min_lift
            and _log_likelihood_ratio(toxic_count, stem.harmless, toxic_rate)
            >= _MIN_LOG_LIKELIHOOD_RATIO
        ):
            is_cue[stem.uses] = True
    return is_toxic[rows] & np.isin(codes, word_ids[is_cue])


class _StemStats(NamedTuple):
    """Occurrence statistics for a stem.

    ``uses`` indexes its occurrences in toxic texts, ``harmless`` is its count in non-toxic texts,
    and ``by_chance`` is the count expected in toxic texts at the non-toxic rate.
    """

    uses: np.ndarray
    harmless: float
    by_chance: float


def _find_candidate_stems(
    features: np.ndarray,
    toxic_words: np.ndarray,
    non_toxic_words: np.ndarray,
    min_support: float,
) -> list[_StemStats]:
    """Return the stems that meet the support and lift thresholds for a cue, longest first."""
    class_ratio = len(toxic_words) / len(non_toxic_words)
    candidates = []
    for column in features.T:
        stems, word_to_stem = np.unique(column, return_inverse=True)
        toxic_stems = word_to_stem[toxic_words]
        non_toxic_counts = np.bincount(
            word_to_stem[non_toxic_words], minlength=len(stems)
        )
        min_counts = np.maximum(min_support, _MIN_LIFT * class_ratio * non_toxic_counts)
        is_candidate = (stems != MISSING_FEATURE) & (
            np.bincount(toxic_stems, minlength=len(stems)) >= min_counts
        )
        occurrences = np.flatnonzero(is_candidate[toxic_stems])
        occurrences = occurrences[np.argsort(toxic_stems[occurrences], kind="stable")]
        groups = zip(
            np.split(occurrences, run_offsets(toxic_stems[occurrences])[1:-1]),
            non_toxic_counts[is_candidate],
        )
        candidates += (
            _StemStats(indices, count, class_ratio * count) for indices, count in groups
        )
    return candidates


def _greedy_set_cover(
    stems: list[_StemStats], text_ids: np.ndarray, min_gain: float
) -> np.ndarray:
    """Greedily select the stems that best cover the texts; return a mask of their occurrences."""
    is_cue = np.zeros(len(text_ids), bool)
    cues_needed = np.full(text_ids.max() + 1, _CUES_PER_TEXT)
    # Lazy greedy: gains never increase, so re-evaluate a stem only when it tops the heap.
    heap = [(-np.inf, stem_index) for stem_index in range(len(stems))]
    while heap:
        _, stem_index = heapq.heappop(heap)
        occurrences = stems[stem_index].uses
        covered_ids, counts = np.unique(
            text_ids[occurrences[~is_cue[occurrences]]], return_counts=True
        )
        added_coverage = np.minimum(counts, cues_needed[covered_ids])
        gain = added_coverage.sum() - stems[stem_index].by_chance
        if gain < min_gain:
            continue
        if heap and (-gain, stem_index) > heap[0]:
            heapq.heappush(heap, (-gain, stem_index))
            continue
        is_cue[occurrences] = True
        cues_needed[covered_ids] -= added_coverage
    return is_cue


def _log_likelihood_ratio(
    toxic_count: int, non_toxic_count: float, toxic_rate: float
) -> float:
    """Return the log-likelihood ratio of the observed counts against the base ``toxic_rate``."""
    total = toxic_count + non_toxic_count
    classes = (toxic_count, toxic_rate), (non_toxic_count, 1 - toxic_rate)
    return sum(
        count * np.log(count / (total * rate)) for count, rate in classes if count
    )
