WITH inserted AS (
    SELECT DISTINCT ON (id) request_id, true AS is_inserted
    FROM accepted JOIN ingest_runs USING (run_id) ANTI JOIN users USING (id)
    WHERE NOT too_long
    ORDER BY scheduled_at, run_id, request_id
)
SELECT run_id, count(request_id) AS n_requests, count(request_id) - count(reason) AS n_published,
    count(is_inserted) AS n_inserted, n_published - n_inserted AS n_refused,
    ((SELECT count(*) FROM users) + sum(n_inserted) OVER (ORDER BY scheduled_at, run_id))::BIGINT AS total_users
FROM ingest_runs LEFT JOIN responses USING (run_id) LEFT JOIN inserted USING (request_id)
GROUP BY run_id, scheduled_at
