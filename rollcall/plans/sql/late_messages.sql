SELECT msg_partition, msg_offset, msg_ts,
    max(msg_ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS newest_before,
    (epoch_us(newest_before) - epoch_us(msg_ts)) // 1000 AS late_ms
FROM messages QUALIFY newest_before > msg_ts + INTERVAL 60 SECONDS
