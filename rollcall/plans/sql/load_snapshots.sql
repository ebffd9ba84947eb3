FROM stored_users
UNION ALL (
    SELECT DISTINCT ON (id)
        id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture
    FROM records ANTI JOIN users USING (id) WHERE fault IS NULL
    ORDER BY arrival
)
