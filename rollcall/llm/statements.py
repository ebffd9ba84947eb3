"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Each reads from a `documents` view."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS content FROM documents)
WINDOW equal AS (PARTITION BY content)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN generate_series(1, greatest(len(words) - 2, 1))]
    ) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM sized x JOIN sized y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY a, b, x.size, y.size
    HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""
