SELECT request_id, first_name, last_name, gender, address, post_code, email
FROM responses
WHERE len(list_filter(missing, lambda path: regexp_matches(path, '^(gender|name|location|email)'))) = 0
