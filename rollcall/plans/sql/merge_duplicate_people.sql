WITH RECURSIVE anchors AS (
    SELECT id, min(id) OVER (PARTITION BY email_key) AS other FROM users WHERE email_key IS NOT NULL
    UNION SELECT id, min(id) OVER (PARTITION BY phone_key) FROM users WHERE phone_key IS NOT NULL
),
links AS (SELECT id, other FROM anchors UNION SELECT other, id FROM anchors),
reached AS (
    SELECT id, id AS start FROM users
    UNION SELECT links.other, reached.start FROM reached JOIN links USING (id) WHERE reached.start < links.other
),
clusters AS (SELECT id, min(start) AS cluster_id FROM reached GROUP BY id),
members AS (
    SELECT *, row_number() OVER (ORDER BY registered_at DESC NULLS LAST, id) AS recency
    FROM users JOIN clusters USING (id)
)
SELECT cluster_id AS person_id, count(*) AS n_users, min(registered_at) AS first_registered,
    arg_min(first_name, recency) FILTER (trim(first_name, ' ') <> '') AS first_name,
    arg_min(last_name, recency) FILTER (trim(last_name, ' ') <> '') AS last_name,
    arg_min(gender, recency) FILTER (trim(gender, ' ') <> '') AS gender,
    arg_min(address, recency) FILTER (trim(address, ' ') <> '') AS address,
    arg_min(post_code, recency) FILTER (trim(post_code, ' ') <> '') AS post_code,
    arg_min(email, recency) FILTER (trim(email, ' ') <> '') AS email,
    arg_min(phone, recency) FILTER (trim(phone, ' ') <> '') AS phone
FROM members GROUP BY cluster_id
