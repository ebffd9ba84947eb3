SELECT id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture
FROM first_valid_messages
