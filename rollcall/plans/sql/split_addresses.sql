SELECT id, users.country IS NOT NULL AS complete,
    nullif(nullif(regexp_extract(head, '^([0-9]+|None) ', 1), ''), 'None') AS street_number,
    nullif(regexp_replace(head, '^([0-9]+|None) ', ''), 'None') AS street_name,
    nullif(parts[-3], 'None') AS city, nullif(parts[-2], 'None') AS state, nullif(parts[-1], 'None') AS country
FROM (
    SELECT *, CASE WHEN country IS NOT NULL THEN string_split(address, ', ') END AS parts,
        array_to_string(parts[:-4], ', ') AS head
    FROM users
) users
