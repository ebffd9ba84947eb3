-- DuckDB's levenshtein counts bytes, so the edit is spelled out over code points.
WITH named AS (
    SELECT id, post_code, lower(first_name || ' ' || last_name) AS name
    FROM users WHERE first_name <> '' AND last_name <> '' AND post_code <> ''
),
cuts AS (
    SELECT id, post_code, name, left(name, place) AS head, substr(name, place + unnest([1, 2])) AS tail
    FROM (SELECT *, unnest(generate_series(0, length(name))) AS place FROM named)
)
SELECT DISTINCT a.id AS id_a, b.id AS id_b, post_code, (a.name <> b.name)::INTEGER AS distance
FROM cuts a JOIN cuts b USING (post_code, head, tail)
WHERE a.id < b.id
