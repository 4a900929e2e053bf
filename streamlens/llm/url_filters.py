"""Allow or block pages by URL pattern, using only built-in Spark functions.

A pattern is a host followed by a path prefix, such as ``example.org/private/``. It matches that
host and its subdomains. Without a path it matches the whole host, and without a host (``/ads/``)
any host. ``*`` is a wildcard within the host or path, and a trailing ``$`` anchors the path's end.

Rule lists hold many thousands of patterns, so testing each against every URL is too expensive.
Instead, each rule is indexed by its least frequent literal token, and a URL is only matched against
the regular expressions of rules indexed by one of its own tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from streamlens.llm.frames import ascii_lower, sanitize_text, with_lookup_columns
from streamlens.operators.lookups import lookup_join
from streamlens.storage import materialize

ALLOW, BLOCK = "allow", "block"

_TOKEN = "[0-9A-Za-z]+"
# A token not adjacent to a wildcard, so every matching URL contains it as a whole token.
_LITERAL_TOKEN = f"(?<![0-9A-Za-z*]){_TOKEN}(?![0-9A-Za-z*])"
# Added to every URL's tokens. Used as the index key for rules without a literal token.
_CATCH_ALL_TOKEN = ""


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to any ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(sanitize_text(url), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path: everything after the host, up to any ``?`` or ``#``."""
    return regexp_extract(sanitize_text(url), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the highest-precedence ``rule`` and its ``verdict`` to each row.

    ``rules`` has a ``pattern`` and a ``verdict``, "allow" or "block"; any other verdict raises an
    error, and null or empty patterns are ignored. The longest matching pattern takes precedence;
    ties go to a block rule, then to the lexicographically greatest pattern. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows each get their
    own verdict, but each distinct URL is matched only once.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    join_key = concat(url_host(url), url_path(url))
    tokens = array_append(regexp_extract_all("key", lit(_TOKEN), 0), _CATCH_ALL_TOKEN)
    distinct_keys_df = materialize(pages.select(join_key.alias("key")).distinct())
    postings_df = distinct_keys_df.select(
        "key", explode(array_distinct(tokens)).alias("token")
    )

    candidates_df = lookup_join(postings_df, index_rules(rules, postings_df), ["token"])
    precedence = struct(
        length("pattern"), col("verdict") == BLOCK, "pattern", "verdict"
    )
    best_matches_df = materialize(
        candidates_df.filter(regexp_like("key", col("expression")))
        .groupBy("key")
        .agg(F.max(precedence).alias("best"))
        .select("key", "best.pattern", "best.verdict")
    )
    return with_lookup_columns(
        pages,
        join_key,
        best_matches_df,
        lambda best_match: {
            "host": url_host(url),
            "path": url_path(url),
            "rule": best_match["pattern"],
            "verdict": coalesce(best_match["verdict"], lit(default)),
        },
    )


def index_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each distinct rule with its regex (``expression``) and index key (``token``).

    The index key is the rule's literal token that occurs least often in ``postings``.
    """
    validated_verdict = when(
        col("verdict").isin(ALLOW, BLOCK), col("verdict")
    ).otherwise(
        raise_error(concat(lit("the rule neither allows nor blocks: "), "pattern"))
    )
    literals = regexp_extract_all(
        concat(*_split_rule_pattern()), lit(_LITERAL_TOKEN), 0
    )
    rule_tokens_df = materialize(
        rules.filter(col("pattern") != "")
        .select(
            "pattern",
            validated_verdict.alias("verdict"),
            explode_outer(literals).alias("token"),
        )
        .fillna({"token": _CATCH_ALL_TOKEN})
    )
    matched_postings_df = lookup_join(
        postings, rule_tokens_df.select("token").distinct(), ["token"], "left_semi"
    )
    token_counts_df = materialize(matched_postings_df.groupBy("token").count())
    sort_key = struct(zeroifnull("count"), -length("token"), "token")
    return materialize(
        lookup_join(rule_tokens_df, token_counts_df, ["token"], "left")
        .groupBy("pattern", "verdict")
        .agg(F.min(sort_key)["token"].alias("token"))
        .withColumn("expression", _pattern_to_regex())
    )


def _split_rule_pattern() -> tuple[Column, Column]:
    """Split ``pattern`` into host and path, appending a wildcard to an unanchored path prefix."""
    host = ascii_lower(regexp_extract("pattern", r"^[^/$]*", 0))
    path = regexp_replace("pattern", r"^[^/$]*", "")
    is_prefix = (path != "") & ~path.endswith("$")
    exact_path = regexp_replace(path, r"\$\z", "")
    return host, when(is_prefix, concat(path, lit("*"))).otherwise(exact_path)


def _pattern_to_regex() -> Column:
    """Convert ``pattern`` to a regular expression over the concatenated host and path."""

    def glob_to_regex(part: Column, wildcard_regex: str) -> Column:
        escaped = regexp_replace(part, r"[\p{Punct}&&[^*]]", r"\\$0")
        return regexp_replace(escaped, r"\*+", wildcard_regex)

    host, path = _split_rule_pattern()
    subdomains = when(host == "", "[^/]*").otherwise(r"(?:[^/]*\.)?")
    any_path = when(col("pattern").rlike(r"[/$]"), "").otherwise("(?:/.*)?")
    parts = (
        subdomains,
        glob_to_regex(host, "[^/]*"),
        glob_to_regex(path, ".*"),
        any_path,
    )
    return concat(lit(r"(?s)\A"), *parts, lit(r"\z"))
