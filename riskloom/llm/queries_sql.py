"""Brute-force DuckDB reference implementations of the queries, for tests on small tables."""

from riskloom.llm.decontamination import UNSPACED_SCRIPT_RANGES

BENCHMARK_CONTAINMENT_SQL = rf"""
WITH texts AS (
    SELECT 'doc' AS side, doc_id AS id, text FROM documents
    UNION SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        regexp_replace(lower(text), '[{UNSPACED_SCRIPT_RANGES}]', ' \0 ', 'g'), '[\pL\pN]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE side = 'item' AND len(words) > 0
), shingles AS (
    SELECT DISTINCT side, id, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS shingle
    FROM worded, widths WHERE width <= len(words) AND (side = 'doc' OR width = least(len(words), 5))
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item'
), contained AS (
    SELECT docs.id AS doc_id, count(*) / size AS containment
    FROM shingles docs JOIN items USING (shingle) WHERE side = 'doc'
    GROUP BY docs.id, items.id, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment)::INT AS n_items,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id) GROUP BY doc_id
"""
