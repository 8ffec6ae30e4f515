-- The retail accounts.
SELECT account_id, contact_name, company, industry, total_purchase FROM agency_accounts WHERE industry = 'retail'
