"""Tests for URL filter rules against brute-force matching. All URLs are synthetic."""

import itertools
import random
from fnmatch import fnmatchcase

import pytest
from pyspark.errors import SparkRuntimeException

from streamlens.llm.url_filters import ALLOW, BLOCK, index_rules, apply_url_rules
from tests.llm.support import assert_clashing_columns_kept, with_clashing_columns
from tests.support import frame, collect_sorted_rows

RULES_SCHEMA = "pattern STRING, verdict STRING"


def get_url_verdicts(spark, urls, rules, **options):
    pages_df = with_clashing_columns(
        frame(spark, [(url,) for url in urls], "url STRING")
    )
    rows = apply_url_rules(
        pages_df, frame(spark, rules, RULES_SCHEMA), **options
    ).collect()
    assert len(rows) == len(urls)
    assert_clashing_columns_kept(rows)
    return {row.url: (row.host, row.path, row.rule, row.verdict) for row in rows}


def matches_url_pattern(pattern, host, path):
    host_pattern, slash, rest = pattern.removesuffix("$").partition("/")
    path_pattern = slash + rest + "*" * (not pattern.endswith("$"))
    host_matches = not host_pattern or fnmatchcase(f".{host}", f"*.{host_pattern}")
    return host_matches and fnmatchcase(path, path_pattern)


def test_host_and_path_matching_and_rule_precedence(spark):
    rules = [
        ("org/", ALLOW),
        ("Example.org/en/1", BLOCK),
        ("net/a", ALLOW),
        ("net/a", BLOCK),
    ]
    rules += [("com/(a+", ALLOW), (None, BLOCK), ("", BLOCK), ("org/", ALLOW)]
    expected = {
        "https://M.Example.ORG/en/12?to=a://b#c": (
            "m.example.org",
            "/en/12",
            *rules[1],
        ),
        "https://example.org/EN/12": ("example.org", "/EN/12", "org/", ALLOW),
        "https://notexample.org/en/1": ("notexample.org", "/en/1", "org/", ALLOW),
        "x://É.net/ab\nc": ("É.net", "/ab\nc", "net/a", BLOCK),
        "x://com/(a+)": ("com", "/(a+)", "com/(a+", ALLOW),
        "https://example.org": ("example.org", "", None, BLOCK),
        "https://example.org:80/": ("example.org:80", "/", None, BLOCK),
        "https://a.com/b.org/": ("a.com", "/b.org/", None, BLOCK),
        **dict.fromkeys([None, "", "example.org/", "://"], ("", "", None, BLOCK)),
        "x://org/" + "a/" * 50_000: ("org", "/" + "a/" * 50_000, "org/", ALLOW),
    }
    assert get_url_verdicts(spark, [*expected] * 2, rules, default=BLOCK) == expected


def test_rule_index_matches_brute_force(spark, either_size):
    rng = random.Random(0)
    hosts = ["org", "a.org", "ba.org", "b.a.org", "a.com", "a-b.com"]
    paths = ["", "/", "/ad", "/ads", "/ad/x.js", "/x/ad.js", "/a.org/"]
    host_patterns = [*hosts, "", "a.*", "*a.org"]
    path_patterns = [*paths, "$", "/ad$", "/*.js$", "/*d*", "/x/*/"]
    patterns = rng.sample(
        list(map("".join, itertools.product(host_patterns, path_patterns))), 30
    )
    rules = [
        (pattern, rng.choice([ALLOW, BLOCK]))
        for pattern in [*patterns, "/*ds"]
        if pattern
    ]

    expected = {}
    for host, path in itertools.product(hosts, paths):
        matching_rules = [
            (len(p), v == BLOCK, p, v)
            for p, v in rules
            if matches_url_pattern(p, host, path)
        ]
        expected[f"http://{host}{path}"] = (
            host,
            path,
            *max(matching_rules, default=(None, ALLOW))[-2:],
        )
    assert get_url_verdicts(spark, [*expected], rules) == expected


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules = [("example.org/ads/ban", BLOCK), ("example.org/", ALLOW), ("/*x", BLOCK)]
    postings_df = frame(
        spark, [("org",)] * 3 + [("example",)] * 2 + [("ads",)], "token STRING"
    )
    assert collect_sorted_rows(
        index_rules(frame(spark, rules, RULES_SCHEMA), postings_df), "pattern", "token"
    ) == [
        ("/*x", ""),
        ("example.org/", "example"),
        ("example.org/ads/ban", "ads"),
    ]


def test_unknown_verdict_raises(spark):
    with pytest.raises(SparkRuntimeException, match="neither allows nor blocks"):
        get_url_verdicts(spark, ["http://a.org/"], [("org/", "deny")])
