-- The accounts that each dropping policy keeps.
WITH counted AS (
    SELECT account_id, coalesce(NOT isnan(total_purchase), false) AS has_purchase,
        (contact_name IS NOT NULL)::INTEGER + (industry IS NOT NULL)::INTEGER
            + coalesce(NOT isnan(age), false)::INTEGER + has_purchase::INTEGER AS present_count
    FROM agency_accounts
)
SELECT 'any' AS "policy", account_id, present_count FROM counted WHERE present_count = 4
UNION ALL SELECT 'all', account_id, present_count FROM counted WHERE present_count >= 1
UNION ALL SELECT 'thresh', account_id, present_count FROM counted WHERE present_count >= 2
UNION ALL SELECT 'subset', account_id, present_count FROM counted WHERE has_purchase
