SELECT id, first_name, last_name, gender, address, post_code, email, username,
    born_at AS dob, registered_at AS registered_date, phone, picture, age
FROM first_valid_messages
