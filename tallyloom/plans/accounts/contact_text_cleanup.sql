-- Names and titles trimmed, title-cased letter by letter, and split.
WITH stripped AS (
    SELECT account_id, regexp_replace(contact_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS person,
        replace(regexp_replace(contact_title, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 'MGMNT', 'MANAGEMENT') AS title
    FROM agency_accounts
),
cased AS (
    SELECT account_id,
        array_to_string(list_transform(string_split(person, ''), lambda letter, i:
            if(i > 1 AND regexp_matches(person[i - 1], '\pL'), lower(letter), upper(letter))), '') AS full_name,
        array_to_string(list_transform(string_split(title, ''), lambda letter, i:
            if(i > 1 AND regexp_matches(title[i - 1], '\pL'), lower(letter), upper(letter))), '') AS job_title
    FROM stripped
)
SELECT account_id, full_name, regexp_replace(string_split(full_name, ',')[1], '[\s\pZ]+$', '') AS last_name,
    CASE WHEN contains(full_name, ',') THEN regexp_extract(full_name, ',[\s\pZ]*([^ ,]*)', 1) END AS first_name,
    length(full_name)::INTEGER AS name_length, job_title, upper(string_split(job_title, ' ')[1]) AS primary_title,
    CASE WHEN contains(job_title, ' ') THEN lower(job_title[strpos(job_title, ' ') + 1:]) END AS secondary_title
FROM cased
