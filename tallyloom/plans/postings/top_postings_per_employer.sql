-- Each employer's two best-paid adverts.
SELECT employer_id,
    row_number() OVER (PARTITION BY employer_id ORDER BY yearly_maximum_salary DESC, job_id)::INTEGER AS place,
    job_id, job_title, yearly_maximum_salary
FROM job_details
WHERE employer_id IS NOT NULL AND isfinite(yearly_maximum_salary)
QUALIFY place <= 2
