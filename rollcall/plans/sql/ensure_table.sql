SELECT id, first_name, last_name, gender, address, post_code, email, username,
    NULL::TIMESTAMP AS dob, registered_at AS registered_date, phone, picture, NULL::INTEGER AS age
FROM users
