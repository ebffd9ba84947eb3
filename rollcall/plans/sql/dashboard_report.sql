WITH labels AS (
    SELECT id, unnest(['total', 'gender', 'post_code', 'year']) AS section,
        unnest(['all', gender, post_code, year(registered_at)::VARCHAR]) AS label
    FROM users
    UNION ALL SELECT NULL, 'total', 'all'
)
SELECT section, label, count(id) AS n_users,
    CASE WHEN section = 'gender' THEN n_users / sum(n_users) OVER (PARTITION BY section) END AS share,
    (row_number() OVER (PARTITION BY section ORDER BY n_users DESC, label))::INTEGER AS place
FROM labels WHERE label IS NOT NULL
GROUP BY section, label
QUALIFY section <> 'post_code' OR place <= 10
