WITH known AS (
    SELECT id, country, year(registered_at) * 12 + month(registered_at) - 1 AS x
    FROM users WHERE country IS NOT NULL AND registered_at IS NOT NULL
),
months AS (
    SELECT country, unnest((SELECT generate_series(min(x), max(x)) FROM known)) AS x
    FROM (SELECT DISTINCT country FROM known)
),
trends AS (
    SELECT country, avg(n) AS mean_n, avg(x) AS mean_x, if(count(*) > 1, regr_slope(n, x), 0) AS slope,
        unnest(generate_series(max(x) + 1, max(x) + 12)) AS ahead
    FROM (SELECT country, x, count(id) AS n FROM months LEFT JOIN known USING (country, x) GROUP BY ALL)
    GROUP BY country
)
SELECT country, make_date(ahead // 12, ahead % 12 + 1, 1) AS reg_month,
    greatest(mean_n + slope * (ahead - mean_x), 0) AS forecast
FROM trends
