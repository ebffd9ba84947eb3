SELECT DISTINCT ON (id) id, first_name, last_name, gender, address, post_code, email, username,
    born_at AS dob, registered_at AS registered_date, phone, picture, age, run_id
FROM accepted JOIN ingest_runs USING (run_id) WHERE NOT too_long
ORDER BY scheduled_at, run_id, request_id
