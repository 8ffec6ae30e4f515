-- The accounts, and a new one with the next id for every employer that has none.
SELECT account_id, company, industry, false AS is_new FROM agency_accounts
UNION ALL
SELECT (SELECT coalesce(max(account_id), 0) FROM agency_accounts) + row_number() OVER (ORDER BY company),
    company, NULL, true
FROM (SELECT DISTINCT employer_name AS company FROM job_details WHERE employer_name IS NOT NULL)
ANTI JOIN agency_accounts USING (company)
