-- How many contacts have each first name, and each first and last word of a job title.
WITH stripped AS (
    SELECT regexp_replace(contact_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS person,
        replace(regexp_replace(contact_title, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 'MGMNT', 'MANAGEMENT') AS title
    FROM agency_accounts
),
cased AS (
    SELECT
        array_to_string(list_transform(string_split(person, ''), lambda letter, i:
            if(i > 1 AND regexp_matches(person[i - 1], '\pL'), lower(letter), upper(letter))), '') AS full_name,
        array_to_string(list_transform(string_split(title, ''), lambda letter, i:
            if(i > 1 AND regexp_matches(title[i - 1], '\pL'), lower(letter), upper(letter))), '') AS job_title
    FROM stripped
),
words (part, word) AS (
    SELECT 'first_name', regexp_extract(full_name, ',[\s\pZ]*([^ ,]*)', 1) FROM cased WHERE contains(full_name, ',')
    UNION ALL
    SELECT 'first_title_word', string_split(job_title, ' ')[1] FROM cased
    UNION ALL
    SELECT 'last_title_word', string_split(job_title, ' ')[-1] FROM cased
)
SELECT part, word, count(*) AS contacts FROM words WHERE word IS NOT NULL GROUP BY part, word
