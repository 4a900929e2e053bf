"""DuckDB reference queries for the plans expressible in SQL. Not optimized for scale."""

_CONNECTED_COMPONENTS_CTE = """
reachable(id, other) AS (
    SELECT id, id FROM members
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
),
components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE members AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM members
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.id <> b.id AND list_cosine_similarity(a.v, b.v) >= 0.93
),{_CONNECTED_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
       component_id, id = component_id AS kept
FROM components"""

MINHASH_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, unnest(
        [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
),
members AS MATERIALIZED (
    SELECT id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (id) GROUP BY id
),
links AS MATERIALIZED (
    SELECT pairs.id, other
    FROM (SELECT a.id, b.id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY a.id, b.id) pairs
    JOIN members a ON a.id = pairs.id JOIN members b ON b.id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
),{_CONNECTED_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
FROM members JOIN components USING (id)"""

BENCHMARK_CONTAMINATION = r"""
WITH worded AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
grams AS MATERIALIZED (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest(
        [array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]
    ) AS gram
    FROM worded WHERE is_item AND len(words) > 0
),
windows AS (
    SELECT id, width, unnest(range(len(words))) AS start, unnest(
        [array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words))]
    ) AS gram
    FROM worded, (SELECT DISTINCT width FROM grams) WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
          FROM windows JOIN grams USING (width, gram))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item"""

PAGE_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1"""
