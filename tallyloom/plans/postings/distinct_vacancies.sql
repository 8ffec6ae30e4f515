-- The latest advert of each vacancy.
SELECT job_id, employer_id, job_title, location_name, contract_type, application_count
FROM job_details
QUALIFY job_id = max(job_id) OVER (PARTITION BY employer_id, job_title, location_name)
