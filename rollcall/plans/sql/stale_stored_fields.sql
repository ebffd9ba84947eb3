WITH pairs AS (
    SELECT id, stored.registered_at IS NOT DISTINCT FROM sent.registered_at AS same_instant,
        to_json(stored) AS stored_user, doc,
        unnest([
            'first_name', 'last_name', 'gender', 'address', 'post_code',
            'email', 'username', 'registered_date', 'phone', 'picture'
        ]) AS field_name
    FROM users stored JOIN (SELECT DISTINCT ON (id) * FROM user_messages ORDER BY arrival DESC) sent USING (id)
)
SELECT id, field_name, stored_user ->> field_name AS stored_value, doc ->> field_name AS topic_value
FROM pairs
WHERE stored_value IS DISTINCT FROM topic_value AND NOT (field_name = 'registered_date' AND same_instant)
