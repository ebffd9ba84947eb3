SELECT post_code, count(*) AS n_users, row_number() OVER (ORDER BY n_users DESC, post_code) AS place
FROM users WHERE post_code IS NOT NULL GROUP BY post_code
