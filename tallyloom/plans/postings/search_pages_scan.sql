-- The result rows of each search, up to its first failed or empty page.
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
ends AS (
    SELECT search_id, min(results_to_skip) AS ends_at FROM pages WHERE coalesce(len(results), 0) = 0 GROUP BY ALL
)
SELECT request_id, page_position::INTEGER AS page_position, search_id,
    results_to_skip + page_position AS result_position, job_id,
    coalesce(job_title, '') AS job_title, coalesce(location_name, '') AS location_name, posted_on
FROM hits LEFT JOIN ends USING (search_id)
WHERE ends_at IS NULL OR results_to_skip < ends_at
