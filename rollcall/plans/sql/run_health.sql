SELECT run_id, run_state, count(DISTINCT poll_id) AS n_polls, count(request_id) AS n_requests,
    count(*) FILTER (failed) AS n_failed,
    quantile_disc(elapsed_ms, 0.5) AS p50_ms, quantile_disc(elapsed_ms, 0.95) AS p95_ms,
    (SELECT count(*) FROM snapshot_files f WHERE f.run_id = r.run_id) AS n_snapshots,
    greatest(
        (epoch_us(scheduled_at) - lag(epoch_us(scheduled_at)) OVER (ORDER BY scheduled_at, run_id)) // 3600000000 - 1, 0
    ) AS hours_missed
FROM ingest_runs r LEFT JOIN bodies USING (run_id)
GROUP BY run_id, run_state, scheduled_at
