SELECT msg_partition, lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS n_missing
FROM topic_messages QUALIFY n_missing > 0
