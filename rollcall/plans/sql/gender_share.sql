SELECT gender, count(*) AS n_users, n_users / sum(n_users) OVER () AS share
FROM users WHERE gender IS NOT NULL GROUP BY gender
