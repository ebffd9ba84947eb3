SELECT msg_partition, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'bad_utf8'
        WHEN NOT readable THEN 'not_object'
        WHEN id IS NULL THEN 'null_id'
        WHEN too_long THEN 'too_long'
        WHEN id IN (SELECT id FROM users) THEN 'already_stored'
        ELSE 'repeated_id' END AS reason,
    id, msg_value
FROM messages
WHERE arrival NOT IN (SELECT arrival FROM first_valid_messages ANTI JOIN users USING (id))
