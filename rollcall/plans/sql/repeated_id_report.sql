SELECT id, count(*) AS n_deliveries, count(DISTINCT arrival) AS n_messages,
    count(DISTINCT [
        first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture
    ]) AS n_profiles,
    min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM deliveries WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
