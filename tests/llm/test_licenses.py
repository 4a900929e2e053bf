"""Test license detection on known texts, and candidate pruning against a brute-force comparison."""

import itertools
import random
import textwrap

import pytest

from streamlens.llm.license_templates import TEMPLATES, Template
from streamlens.llm.licenses import WHOLE_TEXT, drop_licensed, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents,
    random_prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def full_text(license_id):
    return max(
        (template.text for template in TEMPLATES if template.license == license_id),
        key=len,
    )


def test_detects_every_template_embedded_in_other_text(spark):
    texts = [
        f"{random_prose(30, 1)}\n{template.text}\n{random_prose(30, 2)}"
        for template in TEMPLATES
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_documents(spark, texts)),
        "doc_id",
        "license",
        "category",
        "dice",
    )
    assert actual == [
        (n, template.license, template.category, 1.0)
        for n, template in enumerate(TEMPLATES)
    ]


def test_matches_license_variants_but_not_unrelated_text(spark):
    # The copyright holders named here are fictional.
    commented_apache = textwrap.indent(textwrap.fill(full_text("Apache-2.0"), 60), "# ")
    modified_bsd = full_text("BSD-3-Clause").replace(
        "the copyright holder", "Example Corp"
    )
    expected = {
        f"Copyright (c) 2020 A. Person\n\n{full_text('MIT')}": "MIT",
        f"{commented_apache}\nimport os\n": "Apache-2.0",
        f"© 1999 Example Corp. All rights reserved.\n{modified_bsd}": "BSD-3-Clause",
        "RELEASED | UNDER | THE | MIT | LICENCE": "MIT",
        f"{random_prose(30_000, 0)} Licensed under CC BY-NC 4.0. {random_prose(9, 1)}": "CC-BY-NC-4.0",
        "Their driving license was released under the counter.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    docs_df = make_documents(spark, expected, [(None, text) for text in expected] * 2)
    rows = scan_licenses(with_clashing_columns(docs_df)).collect()
    assert len(rows) == 3 * len(expected)
    assert_clashing_columns_kept(rows)
    for row in rows:
        assert row.license == expected[row.text] and bool(row.matches) == bool(
            row.license
        )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "bb", "ccc", "d"], k=n % 14 + 1)) for n in range(330)
    ]
    templates = [
        Template(f"T{n:02}", "any", text) for n, text in enumerate(texts[300:])
    ]

    def compute_best_dice(text):
        bigrams, *template_bigrams = (
            set(itertools.pairwise(t.split())) for t in (text, *texts[300:])
        )
        dice = max(
            2 * len(bigrams & other) / (len(bigrams) + len(other))
            for other in template_bigrams
            if other
        )
        return [dice] if dice >= threshold else []

    for row in scan_licenses(
        make_documents(spark, texts), templates, threshold
    ).collect():
        actual = [match.dice for match in row.matches if match.sentence == WHOLE_TEXT]
        assert actual == compute_best_dice(row.text)


def test_drops_documents_in_blocked_categories(spark):
    texts = [
        "All rights reserved.",
        "Licensed under CC BY-NC 4.0.",
        full_text("MIT"),
        "Hi.",
        None,
    ]
    assert collect_sorted_rows(
        drop_licensed(make_documents(spark, texts)), "doc_id"
    ) == [(2,), (3,), (4,)]


def test_empty_template_list_matches_nothing(spark):
    result_df = scan_licenses(
        make_documents(spark, ["All rights reserved."]), templates=[]
    )
    assert collect_sorted_rows(result_df, "license", "matches") == [(None, [])]
