SELECT reg_year, count(*) AS n_users, min(registered_at) AS first_registered, max(registered_at) AS last_registered
FROM users GROUP BY reg_year
