SELECT post_code, count(*) AS n_users FROM users WHERE post_code IS NOT NULL GROUP BY post_code
