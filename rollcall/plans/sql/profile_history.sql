WITH marked AS (
    SELECT *, to_json([
            first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture
        ]) AS profile,
        profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY id ORDER BY arrival) AS is_start
    FROM user_messages
)
SELECT id, version_no, min(msg_ts) AS valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, count(*) AS n_messages,
    first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture
FROM (SELECT *, (sum(is_start::INTEGER) OVER (PARTITION BY id ORDER BY arrival))::INTEGER AS version_no FROM marked)
GROUP BY id, version_no,
    first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture
