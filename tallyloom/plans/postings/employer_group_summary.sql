-- Adverts summarised per employer and contract type.
WITH adverts AS (
    SELECT *,
        CASE WHEN isfinite(yearly_minimum_salary) THEN yearly_minimum_salary END AS low,
        CASE WHEN isfinite(yearly_maximum_salary) THEN yearly_maximum_salary END AS high
    FROM job_details
    WHERE employer_id IS NOT NULL AND contract_type IS NOT NULL
)
SELECT employer_id, contract_type, count(*) AS postings, coalesce(sum(application_count), 0)::BIGINT AS applications,
    min(low) AS lowest_salary, max(high) AS highest_salary, avg(high) AS mean_salary,
    first(job_title ORDER BY job_id) FILTER (job_title IS NOT NULL) AS first_title,
    last(job_title ORDER BY job_id) FILTER (job_title IS NOT NULL) AS last_title,
    first(high ORDER BY job_id) FILTER (high IS NOT NULL) AS first_salary,
    last(high ORDER BY job_id) FILTER (high IS NOT NULL) AS last_salary
FROM adverts
GROUP BY employer_id, contract_type
