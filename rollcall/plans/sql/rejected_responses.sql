SELECT request_id, run_id, reason, CASE WHEN reason = 'missing_path' THEN missing[1] END AS first_missing
FROM responses WHERE reason IS NOT NULL
