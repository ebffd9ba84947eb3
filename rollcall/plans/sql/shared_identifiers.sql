SELECT kind, identifier, count(*) AS n_users, min(id) AS least_id
FROM (
    SELECT id, unnest(['email', 'phone', 'username']) AS kind,
        unnest([email_key, phone_key, lower(trim(username, ' '))]) AS identifier
    FROM users
)
WHERE identifier <> ''
GROUP BY ALL HAVING count(*) > 1
