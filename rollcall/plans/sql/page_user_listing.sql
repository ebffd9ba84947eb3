SELECT id, row_number() OVER (ORDER BY registered_at DESC NULLS LAST, id) AS row_no, (row_no + 99) // 100 AS page_no,
    first_name, last_name, gender, address, post_code, email, username,
    registered_at AS registered_date, phone, picture
FROM users
