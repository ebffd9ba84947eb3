SELECT request_id,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    post_code
FROM (SELECT *, json_type(p, '$.location.postcode') AS kind FROM responses WHERE uuid IS NOT NULL)
