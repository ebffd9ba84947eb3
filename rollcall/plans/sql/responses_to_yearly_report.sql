SELECT year(registered_at)::INTEGER AS reg_year, count(*) AS n_users
FROM (SELECT DISTINCT ON (id) registered_at FROM accepted WHERE NOT too_long ORDER BY request_id)
WHERE registered_at IS NOT NULL
GROUP BY ALL
