SELECT id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture, age
FROM deliveries WHERE readable
