WITH donors AS (
    SELECT DISTINCT ON (id) id, post_code, origin
    FROM (
        SELECT id, post_code, 'topic' AS origin, arrival FROM user_messages
        UNION ALL SELECT id, post_code, 'snapshot', arrival FROM records
    )
    WHERE length(post_code) <= 250
    ORDER BY origin = 'snapshot', arrival
)
SELECT id, donors.post_code, origin FROM users LEFT JOIN donors USING (id) WHERE users.post_code IS NULL
