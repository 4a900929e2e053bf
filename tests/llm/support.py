"""Synthetic test documents and reference implementations of logic shared by several operators."""

from __future__ import annotations

import random
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table, frame

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
# Names that collide with the operators' internal columns.
CLASHING_NAMES = ("key", "id", "finding", "count", "row", "was_cut")

# Synthetic texts covering null, whitespace, Unicode, special-token and length edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "It's  WE'LL they'VE 1234 3.14 ...?!  \n\n  tail  ",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ ﬁn e\u0301\u0327 \u0301a 한글 \u1112\u1161\u11ab",
    "汉字没有空格。第二句！🙂👍🏽 ٣٤ Ⅷ ½ \U00010d50\U0001e4d0 \U0010fffd",
    "a\u00a0  b\u2003 \u3000c\x85 d\x1c\x1f e\x00f\u200b g\ufeff\ufffd",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>  <|endoftext|><|endoftext|> <|endof text|>",
    "a" * 3000 + " " + "ab" * 30 + "!" * 200 + " " * 500 + "aaaaaaa",
]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    lengths = (rng.randint(3, 8) for _ in range(count))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


def random_prose(count: int, seed: object, per_sentence: int = 10) -> str:
    """Return ``count`` random words grouped into sentences."""
    tokens = words(count, seed)
    sentences = (
        tokens[start : start + per_sentence] for start in range(0, count, per_sentence)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def make_documents(spark, texts, extra_rows=()):
    """Build a multi-partition DataFrame of ``texts`` with IDs from 0, plus ``extra_rows`` as is."""
    return frame(spark, [*enumerate(texts), *extra_rows], DOCUMENT_SCHEMA).repartition(
        3
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES))


def assert_clashing_columns_kept(rows) -> None:
    assert rows and all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def min_reachable_ids(ids, edges) -> dict:
    min_ids = {node: node for node in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            changed |= min_ids[a] != min_ids[b]
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def write_table(directory: Path, name: str, rows, schema: str) -> None:
    pq.write_table(make_arrow_table(rows, schema), directory / f"{name}.parquet")


def read_table(directory: Path, name: str) -> pa.Table:
    return pq.read_table(directory / f"{name}.parquet")
