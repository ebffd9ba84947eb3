SELECT snapshot_id, count(*) AS n_records,
    count(*) FILTER (confirmed) AS n_confirmed, count(*) FILTER (NOT confirmed) AS n_unconfirmed
FROM (
    SELECT snapshot_id, EXISTS (
        FROM user_messages m WHERE m.id = r.id AND msg_ts BETWEEN written_at - INTERVAL 60 SECONDS AND written_at
    ) AS confirmed
    FROM records r
)
GROUP BY snapshot_id
