SELECT id, msg_partition, msg_offset FROM first_valid_messages ANTI JOIN users USING (id)
