SELECT arg_min(request_id, step) AS first_request_id, poll_id, count(*) AS n_failed,
    min(requested_at) AS started_at, max(requested_at) AS ended_at, bool_and(has_next) AS recovered
FROM (
    SELECT *, row_number() OVER poll AS step, count(*) FILTER (NOT failed) OVER poll AS successes,
        lead(request_id) OVER poll IS NOT NULL AS has_next
    FROM bodies WINDOW poll AS (PARTITION BY poll_id ORDER BY requested_at, request_id)
)
WHERE failed
GROUP BY poll_id, successes HAVING count(*) >= 3
