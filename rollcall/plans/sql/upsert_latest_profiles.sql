WITH latest AS (
    SELECT DISTINCT ON (id)
        id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture
    FROM user_messages WHERE NOT too_long
    ORDER BY arrival DESC
),
changed AS (FROM latest EXCEPT FROM stored_users)
SELECT *, CASE WHEN id IN (SELECT id FROM users) THEN 'updated' ELSE 'inserted' END AS action FROM changed
UNION ALL SELECT *, 'unchanged' FROM stored_users ANTI JOIN changed USING (id)
