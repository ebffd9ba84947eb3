SELECT msg_ts::DATE AS msg_day, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS n_messages,
    field_name IN (
        'id', 'first_name', 'last_name', 'gender', 'address', 'post_code', 'email',
        'username', 'dob', 'registered_date', 'phone', 'picture', 'age'
    ) AS declared
FROM (
    SELECT msg_ts, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM messages WHERE readable
)
GROUP BY ALL
