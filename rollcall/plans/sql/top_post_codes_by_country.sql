SELECT country, post_code, count(*) AS n_users, n_users / sum(n_users) OVER (PARTITION BY country) AS share,
    (row_number() OVER (PARTITION BY country ORDER BY n_users DESC, post_code))::INTEGER AS place
FROM users WHERE country IS NOT NULL AND post_code IS NOT NULL
GROUP BY country, post_code
QUALIFY place <= 10
