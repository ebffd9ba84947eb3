SELECT msg_partition, msg_offset, id, age AS stated_age,
    (year(msg_ts) - year(born_at) - (strftime(msg_ts, '%m%d') < strftime(born_at, '%m%d'))::INTEGER)::INTEGER
        AS true_age
FROM user_messages WHERE stated_age <> true_age
