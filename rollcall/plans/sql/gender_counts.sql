SELECT gender, count(*) AS n_users FROM users WHERE gender IS NOT NULL GROUP BY gender
