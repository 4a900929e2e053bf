"""Load pretrained tokenizer files and split texts at boundaries that preserve tokenization."""

from __future__ import annotations

import os
import re
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from streamlens.llm.arrays import from_strings, to_strings
from streamlens.llm.words import build_byte_class_table, classify_bytes
from streamlens.storage import Location

# Pre-tokenization patterns for byte-level vocabularies and for those with an end-of-word suffix.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_END_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_END_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# Possible final bytes of a Unicode whitespace character in UTF-8.
_WHITESPACE_FINAL_BYTES = bytes(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)
# A two-byte character with a higher lead byte is never whitespace.
_MAX_WHITESPACE_LEAD_BYTE = 0xC2
_BLANK, _SOLID = 1, 2
_BOUNDARY_BYTE_CLASSES = build_byte_class_table(
    rb"[\x20\x09-\x0d]", b"[^" + re.escape(_WHITESPACE_FINAL_BYTES) + b"]"
)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return f"{tokenizer_dir.rstrip('/')}/{name}"


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path or URL. Only the driver needs access to it."""
    return (
        Location(spark, path).read_bytes() if ":/" in path else Path(path).read_bytes()
    )


def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is off by default because each Spark task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_word_pattern(config: dict[str, Any]) -> str | None:
    """Return the pre-tokenization pattern for a tokenizer's JSON config.

    Returns None unless :func:`split_at_safe_boundaries` is known to be safe for the tokenizer.
    """
    for token in config["added_tokens"]:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        is_normalized = token["normalized"] and config["normalizer"]
        if depends_on_context or is_normalized or re.search(r"\s", token["content"]):
            return None
    pre_tokenizer = config["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return None
    if last_step.get("use_regex", True):
        return None if split_steps or config["normalizer"] else BYTE_LEVEL_PATTERN
    normalizers = (config["normalizer"] or {}).get("normalizers")
    has_word_ends = (
        split_steps == [_WORD_END_SPLIT] and normalizers == _WORD_END_NORMALIZERS
    )
    return WORD_END_PATTERN if has_word_ends else None


def split_at_safe_boundaries(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before ASCII whitespace that follows a non-whitespace character.

    Neither pre-tokenization pattern matches or looks ahead across such a boundary, so the segments
    yield the same tokens as the full text. Returns dictionary-encoded segments and per-text offsets.
    """
    data, offsets = from_strings(texts)
    byte_classes = classify_bytes(data, _BOUNDARY_BYTE_CLASSES)
    is_non_whitespace = byte_classes == _SOLID
    is_non_whitespace[1:] |= data[:-1] > _MAX_WHITESPACE_LEAD_BYTE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_whitespace[:-1] & (byte_classes[1:] == _BLANK)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_strings(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )
