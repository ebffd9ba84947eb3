SELECT poll_id, started_at,
    count(*) FILTER (in_budget) AS n_requests,
    count(*) FILTER (NOT in_budget) AS n_over_budget,
    count(p) FILTER (in_budget) AS n_profiles
FROM (
    SELECT *, min(requested_at) OVER (PARTITION BY poll_id) AS started_at,
        requested_at <= started_at + INTERVAL 10 SECONDS AS in_budget
    FROM bodies
)
GROUP BY ALL
