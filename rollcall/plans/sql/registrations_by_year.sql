SELECT reg_year, count(*) AS n_users FROM users WHERE reg_year IS NOT NULL GROUP BY reg_year
