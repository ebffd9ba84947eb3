SELECT request_id, run_id, poll_id, requested_at, elapsed_ms, http_status, body, error_text, call_no, start_ms
FROM paced_calls WHERE call_no <= 10
