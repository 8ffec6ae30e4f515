-- The 100 newest remote adverts, each as it was first listed.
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
remote_hits AS (
    SELECT *
    FROM hits
    WHERE job_id IS NOT NULL AND regexp_matches(
        lower(concat(job_title, chr(10), location_name, chr(10), hit ->> 'jobDescription')),
        '(^|[^\pL\pN_])(remote|wfh)($|[^\pL\pN_])|work[\s\pZ]*from[\s\pZ]*home|home[-\s\pZ]?based'
        || '|home[\s\pZ]*working|fully[\s\pZ]*remote|remote[-\s\pZ]?first'
    )
),
first_listings AS (
    SELECT * FROM remote_hits QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY request_id, page_position) = 1
)
SELECT job_id, row_number() OVER (ORDER BY posted_on DESC NULLS LAST, job_id)::INTEGER AS place,
    posted_on, job_title, location_name
FROM first_listings
QUALIFY place <= 100
