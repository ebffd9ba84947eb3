SELECT window_start, count(*) AS n_requests, count(*) FILTER (failed) AS n_failed,
    n_failed / n_requests AS failure_rate, avg(elapsed_ms) AS mean_elapsed_ms
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, requested_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM bodies
)
GROUP BY window_start
