SELECT country, count(*) AS n_users, count(post_code) AS n_with_code,
    n_with_code - count(try_cast(post_code AS INTEGER))
        FILTER (json_type(p, '$.location.postcode') IN ('BIGINT', 'UBIGINT')) AS n_lost,
    n_lost / nullif(n_with_code, 0) AS lost_share
FROM (SELECT DISTINCT ON (uuid) * FROM responses WHERE uuid IS NOT NULL ORDER BY request_id)
GROUP BY country
