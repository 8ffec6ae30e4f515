-- Every advert with the name and the columns of its export.
SELECT job_id, 'permanent' AS output_name, job_title, yearly_maximum_salary
FROM job_details WHERE contract_type = 'Permanent'
UNION ALL BY NAME
SELECT job_id, 'contract' AS output_name, job_title, salary_type
FROM job_details WHERE contract_type = 'Contract'
UNION ALL BY NAME
SELECT job_id, 'other' AS output_name, contract_type
FROM job_details WHERE contract_type IS NULL OR contract_type NOT IN ('Permanent', 'Contract')
