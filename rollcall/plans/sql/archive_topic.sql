SELECT msg_ts::DATE AS msg_day, msg_partition, count(*) AS n_messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes,
    min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM messages GROUP BY ALL
