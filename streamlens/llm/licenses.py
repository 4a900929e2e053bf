"""Detect licenses in documents by Dice similarity, using only built-in Spark functions.

Documents and templates get the same normalization: lowercase, US spelling of "license", and no
punctuation or copyright statements. A passage matches a template if the Dice coefficient of their
word bigram sets, ``2 * shared / (size + template_size)``, is at least the threshold. A document's
passages are its full text, each sentence or line, and a template-length window starting at any
sentence that shares a template's first bigram. This covers license files, one-line notices and
headers.

At threshold ``t``, each set in a match is at least ``t / (2 - t)`` times the size of the other,
and their overlap covers at least that fraction of the template. The first bound prunes templates
by size (length filtering); the second means only the most selective bigrams of each template need
indexing (prefix filtering). Neither causes false negatives. The index is broadcast, so passages
are compared map-side and only matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from streamlens.llm.frames import (
    nested_literal,
    let,
    row_key,
    create_literal_df,
    repartition_if_small,
    sanitize_text,
    with_lookup_columns,
    anti_join,
)
from streamlens.llm.license_templates import (
    PROPRIETARY,
    RESTRICTED,
    TEMPLATES,
    Template,
)
from streamlens.storage import materialize

# Caps the size of the template broadcast. All published licenses combined fit within this limit.
MAX_TEMPLATE_CHARS = 16 << 20
WHOLE_TEXT = -1

_SENTENCE_BREAK = r"\n|[.!?]\s"
_COPYRIGHT_STATEMENT = r"^\W{0,16}(?:copyright|\(c\)|©)[\Wc]{0,16}\d{4}"
_WORD = r"[\p{L}\p{N}]+"
# Prevents floating-point rounding from pruning a match that lies exactly on a bound.
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the ``license``, ``category`` and ``dice`` of the primary match, plus all ``matches``.

    Each sentence (zero-indexed) and the ``WHOLE_TEXT`` get at most one match: the one with the
    highest Dice coefficient. The primary match shares the most bigrams with its template. Ties are
    broken by highest coefficient, then earliest sentence, then license name in ascending order.

    If nothing matches, as with a null or empty text, the three columns are null and ``matches`` is
    empty. Texts are scanned in full regardless of length. Duplicate rows each get a result, and
    ids may be null.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        primary_match = {
            name: result["matches"][0][name] for name in ("license", "category", "dice")
        }
        return {**primary_match, "matches": coalesce(result["matches"], array())}

    key = row_key(id_column, text)
    matches = _find_best_matches(
        repartition_if_small(docs).select(key, text).toDF("key", "text"),
        templates,
        threshold,
    )
    sort_keys = (-col("shared"), -col("dice"), "sentence")
    match = struct("license", "category", "dice", "sentence").alias("match")
    ranked = sort_array(collect_list(struct(*sort_keys, match)))["match"].alias(
        "matches"
    )
    return with_lookup_columns(
        docs, key, materialize(matches.groupBy("key").agg(ranked)), build_columns
    )


def drop_licensed(
    docs: DataFrame,
    categories: Collection[str] = (RESTRICTED, PROPRIETARY),
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows whose primary license is in one of ``categories``, leaving the rest unchanged."""
    key = row_key(id_column, text)
    scanned = scan_licenses(
        docs.select(id_column, text), templates, threshold, id_column, text
    )
    excluded_keys = scanned.filter(col("category").isin(*categories)).select(
        key.alias("key")
    )
    return anti_join(docs, key, materialize(excluded_keys.distinct()))


def _find_best_matches(
    texts: DataFrame, templates: Sequence[Template], threshold: float
) -> DataFrame:
    """Return the best matching template, if any, for each ``key`` and ``sentence``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_ratio = threshold / (2 - threshold) - _EPSILON
    prepared = _prepare_templates(texts.sparkSession, templates)
    template_stats = prepared.select("opening", "length", "template_size").collect()
    sizes = [row.template_size for row in template_stats] or [1]
    lengths_by_prefix: dict[str, list[int]] = {}
    for prefix, length in sorted({(row.opening, row.length) for row in template_stats}):
        lengths_by_prefix.setdefault(prefix, []).append(length)

    size = col("size")
    template_size = col("template_size")
    probes = (
        _extract_passages(texts, lengths_by_prefix)
        .filter(size.between(min_ratio * min(sizes), max(sizes) / min_ratio))
        .withColumn("probe", explode("bigrams"))
    )
    indexed_bigrams = F.slice(
        "template_bigrams", 1, template_size - ceil(min_ratio * template_size) + 1
    )
    inverted_index = prepared.select(
        "template", "template_size", explode(indexed_bigrams).alias("indexed")
    )
    size_in_range = size.between(min_ratio * template_size, template_size / min_ratio)
    template_details = prepared.select(
        "template", "license", "category", "template_bigrams"
    )
    overlap = F.size(array_intersect("bigrams", "template_bigrams"))
    ranked = struct(
        -col("dice"), -col("shared"), "license", "category", "dice", "shared"
    )
    return (
        probes.join(
            broadcast(inverted_index), (col("probe") == col("indexed")) & size_in_range
        )
        .join(broadcast(template_details), "template")
        .withColumns({"shared": overlap, "dice": 2 * overlap / (size + template_size)})
        .filter(col("dice") >= threshold)
        .groupBy("key", "sentence")
        .agg(F.min(ranked).alias("best"))
        .select(
            "key",
            "sentence",
            "best.license",
            "best.category",
            "best.dice",
            "best.shared",
        )
    )


def _prepare_templates(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Compute each template's hashed bigrams, dropping templates that have none.

    Bigrams are sorted longest first, since longer ones tend to be rarer.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]

    def hash_with_length(first: Column, second: Column) -> Column:
        return struct(
            F.length(first) + F.length(second), xxhash64(first, second).alias("hash")
        )

    bigram_hashes = sort_array(_bigrams(col("words"), hash_with_length), asc=False)[
        "hash"
    ]
    return materialize(
        create_literal_df(
            spark, rows, "template int, license string, category string, text string"
        )
        .withColumn("words", flatten(_tokenize_sentences("text")))
        .withColumns(
            {"opening": _first_bigram(col("words")), "length": F.size("words")}
        )
        .withColumn("template_bigrams", bigram_hashes)
        .withColumn("template_size", F.size("template_bigrams"))
        .filter("template_size > 0")
        .drop("text", "words")
    )


def _tokenize_sentences(text: str) -> Column:
    """Split each sentence or line into normalized words. Copyright statements yield no words."""

    def tokenize(sentence: Column) -> Column:
        content = when(sentence.rlike(_COPYRIGHT_STATEMENT), "").otherwise(sentence)
        return regexp_extract_all(content, lit(_WORD), 0)

    normalized = replace(lower(sanitize_text(text)), lit("licenc"), lit("licens"))
    return transform(split(normalized, _SENTENCE_BREAK), tokenize)


def _first_bigram(words: Column) -> Column:
    return array_join(F.slice(words, 1, 2), " ")


def _bigrams(words: Column, combine: Callable[[Column, Column], Column]) -> Column:
    count = greatest(F.size(words) - 1, lit(0))
    return array_distinct(
        zip_with(F.slice(words, 1, count), F.slice(words, 2, count), combine)
    )


def _extract_passages(
    texts: DataFrame, lengths_by_prefix: dict[str, list[int]]
) -> DataFrame:
    """Return one row per passage with its hashed ``bigrams``.

    ``lengths_by_prefix`` maps a first bigram to the word counts of the templates starting with it.
    """
    length_lookup = nested_literal(lengths_by_prefix, "map<string, array<int>>")

    def hash_bigrams(words: Column) -> Column:
        return _bigrams(words, lambda first, second: xxhash64(first, second))

    def make_passage(index: Column, bigrams: Column) -> Column:
        return struct(index.alias("sentence"), bigrams.alias("bigrams"))

    def build_passages(sentences: Column) -> Column:
        def build_windows(words: Column, index: Column) -> Column:
            def build_window(length: Column) -> Column:
                lookahead = flatten(F.slice(sentences, index + 1, length))
                return make_passage(
                    index, let(F.slice(lookahead, 1, length), hash_bigrams)
                )

            return transform(length_lookup[_first_bigram(words)], build_window)

        def append_whole_text(sentence_passages: Column) -> Column:
            boundary_bigrams = _bigrams(
                sentences, lambda a, b: xxhash64(element_at(a, -1), b[0])
            )
            bigrams = array_union(
                flatten(sentence_passages["bigrams"]), boundary_bigrams
            )
            return array_append(
                sentence_passages, make_passage(lit(WHOLE_TEXT), bigrams)
            )

        sentence_passages = transform(
            sentences, lambda words, index: make_passage(index, hash_bigrams(words))
        )
        window_passages = flatten(array_compact(transform(sentences, build_windows)))
        return concat(let(sentence_passages, append_whole_text), window_passages)

    nonempty_sentences = F.filter(
        _tokenize_sentences("text"), lambda words: F.size(words) > 0
    )
    return texts.select(
        "key", inline(let(nonempty_sentences, build_passages))
    ).withColumn("size", F.size("bigrams"))
