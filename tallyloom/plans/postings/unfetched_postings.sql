-- The listed adverts that have no details.
WITH hits AS (
    SELECT request_id, unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.results[*]')) AS hit
    FROM job_search_pages
    WHERE http_status = 200
),
listed AS (
    SELECT request_id, try_cast(hit ->> 'jobId' AS BIGINT) AS job_id FROM hits
)
SELECT job_id, count(*) AS listings, min(request_id) AS first_request_id
FROM listed ANTI JOIN job_details USING (job_id)
WHERE job_id IS NOT NULL
GROUP BY job_id
