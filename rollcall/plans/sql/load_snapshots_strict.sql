WITH tried AS (
    SELECT snapshot_id, record_pos,
        coalesce(fault, CASE WHEN id IN (SELECT id FROM users)
            OR record_pos > min(record_pos) OVER (PARTITION BY snapshot_id, id) THEN 'repeated_id' END) AS stop
    FROM elements
)
SELECT snapshot_id, count(record_pos) AS n_records,
    coalesce(min(record_pos) FILTER (stop IS NOT NULL) - 1, n_records) AS n_inserted,
    CASE WHEN bool_or(items IS NULL) THEN 'unreadable' ELSE arg_min(stop, record_pos) END AS stop_reason
FROM files LEFT JOIN tried USING (snapshot_id)
GROUP BY snapshot_id
