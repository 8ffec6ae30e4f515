-- The deleted accounts with their old values, and the updated ones with their new values.
SELECT account_id, 'deleted' AS change_kind, account_manager, modified_date, NULL AS previous_modified
FROM agency_accounts
WHERE churn = 1
UNION ALL
SELECT account_id, 'updated', 1, TIMESTAMPTZ '2026-07-01 00:00:00+00', modified_date
FROM agency_accounts
WHERE churn IS DISTINCT FROM 1 AND account_manager = 0 AND isfinite(num_sites) AND num_sites >= 10
