-- The requests that failed or whose body holds no list of results.
SELECT request_id, search_id, results_to_skip, http_status,
    CASE WHEN http_status <> 200 THEN 'request failed' ELSE 'bad body' END AS failure
FROM job_search_pages
WHERE http_status <> 200
    OR json_type(CASE WHEN json_valid(body) THEN body END, '$.results') IS DISTINCT FROM 'ARRAY'
