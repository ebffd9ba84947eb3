SELECT id IN (SELECT id FROM user_messages) AS in_topic, id IN (SELECT id FROM records) AS in_snapshot,
    id IN (SELECT id FROM users) AS in_table, count(*) AS n_ids, min(id) AS least_id
FROM (SELECT id FROM user_messages UNION SELECT id FROM records UNION SELECT id FROM users)
GROUP BY ALL
