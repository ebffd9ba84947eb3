WITH c AS (SELECT DISTINCT id, nullif(lower(trim(COLUMNS(* EXCLUDE (id)), ' ')), '') AS "\0" FROM contact_records),
u AS (SELECT id, nullif(lower(trim(COLUMNS(* EXCLUDE (id)), ' ')), '') AS "\0" FROM stored_users),
candidates AS (
    SELECT c.id AS contact_id, u.id, 'email' AS matched_on FROM c JOIN u USING (email)
    UNION ALL SELECT c.id, u.id, 'name_address' FROM c JOIN u USING (first_name, last_name, address)
    UNION ALL SELECT id, NULL, 'none' FROM c
)
SELECT DISTINCT ON (contact_id) contact_id, min(id) AS user_id, matched_on, count(id) AS n_candidates
FROM candidates GROUP BY contact_id, matched_on
ORDER BY matched_on
