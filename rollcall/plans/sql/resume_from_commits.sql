SELECT DISTINCT ON (id) id, msg_partition, msg_offset,
    first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture
FROM user_messages LEFT JOIN positions USING (msg_partition) ANTI JOIN users USING (id)
WHERE NOT too_long AND coalesce(msg_offset > committed_offset, true)
ORDER BY arrival
