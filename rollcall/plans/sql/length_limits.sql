SELECT msg_partition, msg_offset, id FROM user_messages WHERE too_long
