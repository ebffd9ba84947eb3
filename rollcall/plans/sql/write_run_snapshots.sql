SELECT run_id, count(id) AS n_users, count(DISTINCT id) AS n_ids
FROM ingest_runs LEFT JOIN accepted USING (run_id)
GROUP BY run_id
