SELECT request_id, run_id, poll_id, requested_at, elapsed_ms, http_status, body, error_text FROM bodies
