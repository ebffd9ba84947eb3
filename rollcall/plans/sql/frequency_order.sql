SELECT reg_year, count(*) AS n_users, row_number() OVER (ORDER BY n_users DESC, reg_year) AS place
FROM users WHERE reg_year IS NOT NULL GROUP BY reg_year
