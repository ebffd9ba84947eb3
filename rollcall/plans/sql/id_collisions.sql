SELECT id, count(DISTINCT uuid) AS n_uuids, count(*) AS n_responses, arg_min(uuid, request_id) AS kept_uuid
FROM responses GROUP BY id HAVING n_uuids > 1
