SELECT request_id, uuid, id FROM responses WHERE uuid IS NOT NULL
