-- The dataset's tables with their JSON and date text parsed. Every statement in this folder builds on these.
WITH date_text AS (
    SELECT '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:\d\d)?)' AS zoned,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?' AS unzoned
),
dated_users AS (
    SELECT *,
        CASE WHEN regexp_full_match(registered_date, (SELECT zoned FROM date_text))
            THEN try_cast(registered_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(registered_date, (SELECT unzoned FROM date_text))
            THEN try_cast(registered_date AS TIMESTAMP) END AS registered_at
    FROM stored_users
),
users AS (
    SELECT *, year(registered_at)::INTEGER AS reg_year,
        CASE WHEN len(string_split(address, ', ')) > 3 THEN string_split(address, ', ')[-1] END AS country,
        nullif(lower(trim(email, ' ')), '') AS email_key,
        nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_key
    FROM dated_users
),
decoded AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc
    FROM (SELECT * REPLACE (msg_ts AT TIME ZONE 'UTC' AS msg_ts), try(decode(msg_value)) AS text FROM topic_messages)
),
deliveries AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS readable,
        doc ->> 'id' AS id, doc ->> 'first_name' AS first_name, doc ->> 'last_name' AS last_name,
        doc ->> 'gender' AS gender, doc ->> 'address' AS address, doc ->> 'post_code' AS post_code,
        doc ->> 'email' AS email, doc ->> 'username' AS username, doc ->> 'dob' AS dob,
        doc ->> 'registered_date' AS registered_date, doc ->> 'phone' AS phone, doc ->> 'picture' AS picture,
        CASE WHEN json_type(doc, 'age') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'age' AS INTEGER) END AS age,
        CASE WHEN regexp_full_match(dob, (SELECT zoned FROM date_text))
            THEN try_cast(dob AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(dob, (SELECT unzoned FROM date_text))
            THEN try_cast(dob AS TIMESTAMP) END AS born_at,
        CASE WHEN regexp_full_match(registered_date, (SELECT zoned FROM date_text))
            THEN try_cast(registered_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(registered_date, (SELECT unzoned FROM date_text))
            THEN try_cast(registered_date AS TIMESTAMP) END AS registered_at,
        coalesce(length(id) > 2250 OR greatest(
            length(first_name), length(last_name), length(gender), length(address), length(post_code),
            length(email), length(username), length(registered_date), length(phone), length(picture)
        ) > 250, false) AS too_long,
        dense_rank() OVER (ORDER BY msg_ts, msg_partition, msg_offset) AS arrival
    FROM decoded
),
messages AS (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM deliveries),
user_messages AS (SELECT * FROM messages WHERE id IS NOT NULL),
first_messages AS (SELECT DISTINCT ON (id) * FROM user_messages ORDER BY arrival),
first_valid_messages AS (SELECT DISTINCT ON (id) * FROM user_messages WHERE NOT too_long ORDER BY arrival),
positions AS (
    SELECT DISTINCT ON (msg_partition) msg_partition, last_offset AS committed_offset
    FROM consumer_commits ORDER BY committed_at DESC, commit_id DESC
),
files AS (
    SELECT snapshot_id, written_at AT TIME ZONE 'UTC' AS written_at,
        CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS items
    FROM (SELECT *, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS doc FROM snapshot_files)
),
elements AS (
    SELECT *,
        doc ->> 'id' AS id, doc ->> 'first_name' AS first_name, doc ->> 'last_name' AS last_name,
        doc ->> 'gender' AS gender, doc ->> 'address' AS address, doc ->> 'post_code' AS post_code,
        doc ->> 'email' AS email, doc ->> 'username' AS username, doc ->> 'dob' AS dob,
        doc ->> 'registered_date' AS registered_date, doc ->> 'phone' AS phone, doc ->> 'picture' AS picture,
        CASE WHEN json_type(doc, 'age') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'age' AS INTEGER) END AS age,
        coalesce(length(id) > 2250 OR greatest(
            length(first_name), length(last_name), length(gender), length(address), length(post_code),
            length(email), length(username), length(registered_date), length(phone), length(picture)
        ) > 250, false) AS too_long,
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN NOT list_has_all(json_keys(doc), [
                'id', 'first_name', 'last_name', 'gender', 'address', 'post_code',
                'email', 'username', 'registered_date', 'phone', 'picture'
            ]) THEN 'missing_key'
            WHEN id IS NULL THEN 'null_id'
            WHEN too_long THEN 'too_long' END AS fault,
        row_number() OVER (ORDER BY written_at, snapshot_id, record_pos) AS arrival
    FROM (
        SELECT snapshot_id, written_at, generate_subscripts(items, 1)::INTEGER AS record_pos, unnest(items) AS doc
        FROM files
    )
),
records AS (SELECT * FROM elements WHERE id IS NOT NULL),
bodies AS (
    SELECT * REPLACE (requested_at AT TIME ZONE 'UTC' AS requested_at),
        http_status IS DISTINCT FROM 200 AS failed,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc,
        CASE WHEN json_type(doc, '$.results[0]') = 'OBJECT' THEN json_extract(doc, '$.results[0]') END AS p
    FROM api_responses
),
responses AS (
    SELECT *,
        list_filter([
            'gender', 'name.first', 'name.last', 'location.street.number', 'location.street.name', 'location.city',
            'location.state', 'location.country', 'location.postcode', 'email', 'login.uuid', 'login.username',
            'dob.date', 'dob.age', 'registered.date', 'phone', 'picture.medium'
        ], lambda path: json_type(p, '$.' || path) IS NULL) AS missing,
        CASE WHEN json_type(p, '$.login.uuid') = 'VARCHAR' THEN p ->> '$.login.uuid' END AS uuid,
        CASE WHEN body IS NULL THEN 'no_answer' WHEN doc IS NULL THEN 'not_json' WHEN p IS NULL THEN 'no_result'
            WHEN len(missing) > 0 THEN 'missing_path' WHEN uuid IS NULL THEN 'bad_uuid' END AS reason,
        p ->> '$.location.city' AS city, p ->> '$.location.state' AS state, p ->> '$.location.country' AS country,
        substr(uuid, 11) AS id, p ->> '$.name.first' AS first_name, p ->> '$.name.last' AS last_name,
        concat_ws(', ',
            coalesce(p ->> '$.location.street.number', 'None')
                || ' ' || coalesce(p ->> '$.location.street.name', 'None'),
            coalesce(city, 'None'), coalesce(state, 'None'), coalesce(country, 'None')
        ) AS address,
        p ->> '$.gender' AS gender, p ->> '$.location.postcode' AS post_code, p ->> '$.email' AS email,
        p ->> '$.login.username' AS username, p ->> '$.dob.date' AS dob, p ->> '$.registered.date' AS registered_date,
        p ->> '$.phone' AS phone, p ->> '$.picture.medium' AS picture,
        CASE WHEN json_type(p, '$.dob.age') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(p ->> '$.dob.age' AS INTEGER) END AS age,
        CASE WHEN regexp_full_match(dob, (SELECT zoned FROM date_text))
            THEN try_cast(dob AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(dob, (SELECT unzoned FROM date_text))
            THEN try_cast(dob AS TIMESTAMP) END AS born_at,
        CASE WHEN regexp_full_match(registered_date, (SELECT zoned FROM date_text))
            THEN try_cast(registered_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(registered_date, (SELECT unzoned FROM date_text))
            THEN try_cast(registered_date AS TIMESTAMP) END AS registered_at,
        coalesce(length(id) > 2250 OR greatest(
            length(first_name), length(last_name), length(gender), length(address), length(post_code),
            length(email), length(username), length(registered_date), length(phone), length(picture)
        ) > 250, false) AS too_long
    FROM bodies
),
accepted AS (SELECT * FROM responses WHERE reason IS NULL),
paced_calls AS (
    SELECT *, row_number() OVER calls AS call_no,
        (sum(greatest(elapsed_ms, 0) + 20) OVER calls - greatest(elapsed_ms, 0) - 20)::BIGINT AS start_ms
    FROM responses
    WINDOW calls AS (PARTITION BY poll_id ORDER BY requested_at, request_id)
    QUALIFY start_ms <= 10000
)
