SELECT id, count(*) AS n_messages, count(*) AS n_records FROM accepted GROUP BY id
