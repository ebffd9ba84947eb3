SELECT id, first_name, last_name, gender, address, post_code, email, username,
    registered_at AS registered_date, phone, picture
FROM users
