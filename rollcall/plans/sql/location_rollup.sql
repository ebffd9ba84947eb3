WITH places AS (
    SELECT (3 - bit_count(grouping(country, state, city)))::INTEGER AS depth, country, state, city, count(*) AS n_users
    FROM (SELECT DISTINCT ON (uuid) * FROM responses WHERE uuid IS NOT NULL ORDER BY request_id)
    GROUP BY ROLLUP (country, state, city)
)
SELECT *, CASE WHEN depth > 0 THEN n_users / sum(n_users) OVER siblings END AS parent_share
FROM places
WINDOW siblings AS (PARTITION BY depth, if(depth > 1, country, NULL), if(depth > 2, state, NULL))
