SELECT msg_offset, msg_partition, topic, msg_key, msg_value, msg_ts, msg_ts_type FROM decoded
