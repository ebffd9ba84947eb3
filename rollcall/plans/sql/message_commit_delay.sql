SELECT m.msg_partition, msg_offset, min(c.committed_at) AT TIME ZONE 'UTC' AS committed_at,
    floor((epoch_us(min(c.committed_at)) - epoch_us(msg_ts)) / 1000)::BIGINT AS delay_ms
FROM messages m LEFT JOIN consumer_commits c ON c.msg_partition = m.msg_partition AND last_offset >= msg_offset
GROUP BY m.msg_partition, msg_offset, msg_ts
