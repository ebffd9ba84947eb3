SELECT year(registered_at)::INTEGER AS reg_year, count(*) AS n_users, avg(lived) AS mean_age,
    quantile_cont(lived, 0.25) AS p25_age, quantile_cont(lived, 0.5) AS p50_age, quantile_cont(lived, 0.75) AS p75_age
FROM (SELECT *, (epoch_us(registered_at) - epoch_us(born_at)) / (365.25 * 86400e6) AS lived FROM first_messages)
WHERE lived >= 0 GROUP BY reg_year
