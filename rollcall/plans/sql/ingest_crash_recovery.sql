SELECT msg_partition, msg_offset, CASE WHEN NOT too_long THEN id END AS id,
    CASE WHEN id IS NULL OR too_long THEN 'invalid'
        WHEN arrival IN (SELECT arrival FROM first_valid_messages) THEN 'loaded'
        ELSE 'repeated_id' END AS outcome
FROM messages
