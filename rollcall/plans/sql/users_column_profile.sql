WITH fields AS (
    SELECT unnest([
        'id', 'first_name', 'last_name', 'gender', 'address', 'post_code',
        'email', 'username', 'registered_date', 'phone', 'picture'
    ]) AS field_name
),
counts AS (
    SELECT field_name, text, count(*) AS n
    FROM (UNPIVOT stored_users ON COLUMNS(*) INTO NAME field_name VALUE text) GROUP BY ALL
)
SELECT field_name, ((SELECT count(*) FROM users) - coalesce(sum(n), 0))::BIGINT AS n_null,
    coalesce(sum(n) FILTER (trim(text, ' ') = ''), 0)::BIGINT AS n_blank, count(text) AS n_distinct,
    min(length(text))::INTEGER AS min_length, max(length(text))::INTEGER AS max_length,
    first(text ORDER BY n DESC, text) AS top_value, coalesce(max(n), 0) AS top_count
FROM fields LEFT JOIN counts USING (field_name)
GROUP BY field_name
