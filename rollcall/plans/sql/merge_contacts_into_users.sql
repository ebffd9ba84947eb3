SELECT DISTINCT ON (email_key) * EXCLUDE (email_key)
FROM (SELECT *, lower(trim(email, ' ')) AS email_key FROM contact_records ANTI JOIN users USING (id))
    ANTI JOIN users USING (email_key)
WHERE email_key <> '' AND length(id) <= 2250 AND greatest(
    length(first_name), length(last_name), length(gender), length(address), length(post_code), length(email)
) <= 250
ORDER BY id
