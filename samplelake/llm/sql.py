"""DuckDB reference SQL that defines the expected results of this package's queries in tests."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id AS id, true AS is_document, text FROM documents
    UNION ALL SELECT item_id, false, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), placed AS (
    SELECT serial, id, is_document, len(words) AS size, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS coming
    FROM placed
), windows AS MATERIALIZED (
    SELECT DISTINCT coalesce(id::VARCHAR, '') AS item, coming AS words, len(coming) AS width
    FROM ahead WHERE NOT is_document AND len(coming) = least(size, 10)
), covered AS (
    SELECT serial, item, unnest(range(place, place + width)) AS place
    FROM (
        SELECT serial, place, coming[1:width] AS words
        FROM ahead, (SELECT DISTINCT width FROM windows) WHERE is_document
    ) JOIN windows USING (words)
), hits AS (
    SELECT serial, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM covered GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (serial) WHERE is_document
"""
