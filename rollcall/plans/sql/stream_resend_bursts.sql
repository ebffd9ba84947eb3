WITH marked AS (
    SELECT id, msg_ts, msg_ts > lag(msg_ts) OVER (PARTITION BY id ORDER BY msg_ts) + INTERVAL 5 MINUTES AS is_apart
    FROM user_messages
)
SELECT id, min(msg_ts) AS burst_start, max(msg_ts) AS burst_end, count(*) AS n_messages
FROM (SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY id ORDER BY msg_ts) AS burst FROM marked)
GROUP BY id, burst HAVING count(*) > 1
