WITH labels AS (
    SELECT id, unnest(['total', 'gender', 'post_code', 'year']) AS section,
        unnest(['all', gender, post_code, year(registered_at)::VARCHAR]) AS label
    FROM first_valid_messages
    UNION ALL SELECT NULL, 'total', 'all'
)
SELECT section, label, count(id) AS n_users
FROM labels WHERE label IS NOT NULL
GROUP BY section, label
QUALIFY section <> 'post_code' OR row_number() OVER (PARTITION BY section ORDER BY n_users DESC, label) <= 10
