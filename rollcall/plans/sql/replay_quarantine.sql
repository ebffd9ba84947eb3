WITH invalid AS (
    SELECT msg_partition, msg_offset, arrival, hex(msg_value) AS digits,
        coalesce(text, array_to_string(
            [chr(('0x' || digits[i:i + 1])::INTEGER) FOR i IN range(1, length(digits), 2)], ''
        )) AS reread,
        CASE WHEN json_valid(reread) THEN reread::JSON END AS whole,
        CASE WHEN json_array_length(whole) = 1 THEN whole -> 0 ELSE whole END AS unwrapped
    FROM messages WHERE id IS NULL OR too_long
),
mended AS (
    SELECT msg_partition, msg_offset, arrival,
        CASE WHEN length(unwrapped ->> 'id') <= 2250 THEN unwrapped ->> 'id' END AS id,
        unnest(json_transform(unwrapped, '{
            "first_name": "TEXT", "last_name": "TEXT", "gender": "TEXT", "address": "TEXT", "post_code": "TEXT",
            "email": "TEXT", "username": "TEXT", "registered_date": "TEXT", "phone": "TEXT", "picture": "TEXT"
        }'))
    FROM invalid
)
SELECT msg_partition, msg_offset,
    CASE WHEN id IS NULL THEN 'invalid'
        WHEN id IN (SELECT id FROM users UNION SELECT id FROM first_valid_messages) THEN 'repeated_id'
        WHEN arrival = min(arrival) OVER (PARTITION BY id) THEN 'loaded' ELSE 'repeated_id' END AS outcome,
    id,
    CASE WHEN id IS NOT NULL AND length(COLUMNS(* EXCLUDE (msg_partition, msg_offset, arrival, id))) <= 250
        THEN COLUMNS(* EXCLUDE (msg_partition, msg_offset, arrival, id)) END
FROM mended
