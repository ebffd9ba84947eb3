SELECT snapshot_id, record_pos, CASE WHEN fault = 'not_object' THEN fault ELSE 'ok' END AS status,
    id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture, age
FROM elements
UNION ALL BY NAME
SELECT snapshot_id, 0 AS record_pos, 'unreadable' AS status FROM files WHERE items IS NULL
