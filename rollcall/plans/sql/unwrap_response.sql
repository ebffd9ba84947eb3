SELECT request_id, uuid, age FROM responses WHERE p IS NOT NULL
