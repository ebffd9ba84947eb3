WITH fields AS (
    SELECT unnest([
        'id', 'first_name', 'last_name', 'gender', 'address', 'post_code',
        'email', 'username', 'registered_date', 'phone', 'picture'
    ]) AS field_name
),
lengths AS (
    SELECT field_name, length(doc ->> field_name)::INTEGER AS n
    FROM (SELECT doc, unnest(json_keys(doc)) AS field_name FROM messages)
)
SELECT field_name, count(n) AS n_values, max(n) AS max_length,
    count(*) FILTER (n > if(field_name = 'id', 2250, 250)) AS n_over_limit, count(*) FILTER (n > 50) AS n_over_50
FROM fields LEFT JOIN lengths USING (field_name)
GROUP BY field_name
