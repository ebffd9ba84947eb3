SELECT msg_partition, msg_offset, m.id, email_key AS email, count(*) AS n_others, min(u.id) AS other_id
FROM user_messages m JOIN users u ON email_key = lower(trim(m.email, ' ')) AND u.id <> m.id
GROUP BY msg_partition, msg_offset, m.id, email_key
