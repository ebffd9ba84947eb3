WITH labels AS (
    SELECT arrival, unnest(['total', 'gender', 'post_code', 'year']) AS section,
        unnest(['all', gender, post_code, year(registered_at)::VARCHAR]) AS label
    FROM (FROM users UNION ALL BY NAME FROM first_valid_messages ANTI JOIN users USING (id))
)
SELECT section, label, count(*) - count(arrival) AS n_before, count(arrival) AS n_added, count(*) AS n_after
FROM labels WHERE label IS NOT NULL
GROUP BY section, label HAVING n_added > 0
