SELECT lower(trim(address, ' ')) AS address_key, count(*) AS n_users, count(DISTINCT lower(last_name)) AS n_last_names,
    min(registered_at) AS first_registered, max(registered_at) AS last_registered
FROM users WHERE country IS NOT NULL
GROUP BY address_key HAVING count(*) > 1
