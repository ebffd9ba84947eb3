SELECT request_id, http_status, body, error_text,
    CASE WHEN body IS NULL THEN 'no_answer' WHEN doc IS NULL THEN 'not_json' ELSE 'json' END AS outcome,
    CASE WHEN json_type(doc, '$.results') = 'ARRAY' THEN json_array_length(doc, '$.results')::INTEGER END AS n_results
FROM bodies
