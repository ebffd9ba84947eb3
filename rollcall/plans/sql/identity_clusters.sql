WITH RECURSIVE anchors AS (
    SELECT id, min(id) OVER (PARTITION BY email_key) AS other FROM users WHERE email_key IS NOT NULL
    UNION SELECT id, min(id) OVER (PARTITION BY phone_key) FROM users WHERE phone_key IS NOT NULL
),
links AS (SELECT id, other FROM anchors UNION SELECT other, id FROM anchors),
reached AS (
    SELECT id, id AS start FROM users
    UNION SELECT links.other, reached.start FROM reached JOIN links USING (id) WHERE reached.start < links.other
),
clusters AS (SELECT id, min(start) AS cluster_id FROM reached GROUP BY id)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
