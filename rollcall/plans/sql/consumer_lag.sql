SELECT msg_partition, committed_offset, max(msg_offset) AS end_offset,
    count(msg_offset) FILTER (committed_offset IS NULL OR msg_offset > committed_offset) AS n_pending,
    min(msg_ts) FILTER (committed_offset IS NULL OR msg_offset > committed_offset) AS oldest_pending
FROM messages FULL JOIN positions USING (msg_partition)
GROUP BY ALL
