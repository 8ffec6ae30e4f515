-- Every listed advert that has details, loaded on the first day that listed it.
WITH pages AS (
    SELECT *,
        CASE WHEN http_status = 200 AND json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM job_search_pages
),
listed AS (
    SELECT * EXCLUDE (body, results), unnest(results) AS hit, generate_subscripts(results, 1) - 1 AS page_position
    FROM pages
),
hits AS (
    SELECT *,
        try_cast(hit ->> 'jobId' AS BIGINT) AS job_id,
        hit ->> 'jobTitle' AS job_title,
        hit ->> 'locationName' AS location_name,
        CASE WHEN regexp_full_match(hit ->> 'date', '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(hit ->> 'date', '%d/%m/%Y')::DATE END AS posted_on
    FROM listed
),
without_markup AS (
    SELECT job_id, regexp_replace(
        job_description, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!][^>]*>', ' ', 'g'
    ) AS stripped
    FROM job_details
),
visible AS MATERIALIZED (
    SELECT job_id,
        -- Decodes numeric entities and the named ones that adverts commonly use.
        array_to_string(list_transform(regexp_extract_all(stripped, '&#?\w+;|[^&]+|&'), lambda piece: CASE
            WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INTEGER)
            WHEN regexp_full_match(piece, '&#x[0-9a-fA-F]+;') THEN chr(('0' || piece[3:-2])::INTEGER)
            ELSE coalesce(MAP {
                '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160), '&pound;': '£',
                '&eacute;': 'é', '&ndash;': '–'
            }[piece], piece)
        END), '') AS text
    FROM without_markup
),
-- Every character outside words is put between two marks, so a marked term can match only between word boundaries.
marked_texts AS MATERIALIZED (
    SELECT job_id, regexp_replace(
        regexp_replace(lower(text), '[\s\pZ]+', ' ', 'g'), '[^\pL\pN_]', chr(1) || '\0' || chr(2), 'g'
    ) AS text
    FROM visible
),
marked_terms AS MATERIALIZED (
    SELECT skill, regexp_replace(lower(term), '[^\pL\pN_]', chr(1) || '\0' || chr(2), 'g') AS term FROM skill_terms
),
advert_skills AS (
    SELECT DISTINCT job_id, skill
    FROM marked_texts
    JOIN marked_terms ON contains(chr(2) || text || chr(1), chr(2) || term || chr(1))
),
first_seen AS (
    SELECT job_id, min(run_date) AS loaded_on FROM hits GROUP BY job_id
),
skill_lists AS (
    SELECT job_id, string_agg(skill, ', ' ORDER BY skill) AS skills_list FROM advert_skills GROUP BY job_id
),
adverts AS (
    SELECT *,
        CASE WHEN regexp_full_match(expiration_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(expiration_date, '%d/%m/%Y')::DATE END AS expiry
    FROM job_details
)
SELECT job_id, loaded_on, job_title, expiry AS expiration_date, (expiry - loaded_on - 1)::INTEGER AS days_remaining,
    CASE WHEN full_time THEN 'Full time' WHEN NOT full_time THEN 'Part time' END AS full_time,
    coalesce(skills_list, '') AS skills_list
FROM adverts JOIN first_seen USING (job_id) LEFT JOIN skill_lists USING (job_id)
