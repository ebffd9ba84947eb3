SELECT msg_partition, msg_offset, born_at AS dob, registered_at AS registered_date FROM deliveries WHERE id IS NOT NULL
