SELECT DISTINCT ON (id)
    id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture, age,
    snapshot_id
FROM records ANTI JOIN user_messages USING (id)
ORDER BY arrival
