SELECT date_trunc('hour', msg_ts) AS hour_start, count(*) AS n_messages, count(*) - count(id) AS n_damaged,
    count(DISTINCT id) AS n_users, count(*) FILTER (arrival IN (SELECT arrival FROM first_messages)) AS n_new_users
FROM messages GROUP BY hour_start
