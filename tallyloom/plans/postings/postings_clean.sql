-- Adverts in the stored table's form, as of noon on 2026-06-30.
WITH prepared AS (
    SELECT *,
        CASE WHEN regexp_full_match(expiration_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(expiration_date, '%d/%m/%Y')::DATE END AS expiry,
        regexp_replace(
            job_description, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!][^>]*>', '', 'g'
        ) AS stripped
    FROM job_details
),
decoded AS (
    SELECT *,
        -- Decodes numeric entities and the named ones that adverts commonly use.
        array_to_string(list_transform(regexp_extract_all(stripped, '&#?\w+;|[^&]+|&'), lambda piece: CASE
            WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INTEGER)
            WHEN regexp_full_match(piece, '&#x[0-9a-fA-F]+;') THEN chr(('0' || piece[3:-2])::INTEGER)
            ELSE coalesce(MAP {
                '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160), '&pound;': '£',
                '&eacute;': 'é', '&ndash;': '–'
            }[piece], piece)
        END), '') AS text
    FROM prepared
)
SELECT job_id, employer_id, employer_name, job_title, location_name, yearly_minimum_salary, yearly_maximum_salary,
    date_posted, expiry AS expiration_date, job_url,
    CASE WHEN full_time THEN 'Full time' WHEN NOT full_time THEN 'Part time' END AS full_time,
    contract_type, coalesce(text, stripped) AS job_description, application_count,
    floor(date_diff('hour', TIMESTAMP '2026-06-30 12:00:00', expiry::TIMESTAMP) / 24)::INTEGER AS days_remaining
FROM decoded
