SELECT request_id, poll_id, call_no, start_ms, CASE WHEN reason IS NULL THEN id END AS id FROM paced_calls
