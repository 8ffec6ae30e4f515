-- Account columns recoded.
SELECT account_id, try_cast(trunc(total_purchase) AS BIGINT) AS purchase_whole,
    CASE WHEN NOT isfinite(num_sites) THEN NULL WHEN num_sites <= 7 THEN 'small' WHEN num_sites <= 10 THEN 'medium'
        WHEN num_sites > 10 THEN 'large' END AS size_class,
    CASE account_manager WHEN 1 THEN 'Assigned' WHEN 0 THEN 'None' ELSE 'Unknown' END AS manager_label,
    nullif(plan_tier, 'n/a') AS plan_tier,
    CASE WHEN plan_tier IS NULL THEN 0 ELSE list_position(['basic', 'plus', 'premium'], plan_tier) END AS plan_level,
    if(industry = 'Retail', 'retail', industry) AS industry,
    CASE WHEN isfinite(age) THEN least(age, 65) END AS age,
    CASE WHEN account_manager = 1 AND isfinite(total_purchase) THEN total_purchase END AS managed_purchase,
    string_split(email, '@')[-1] AS email_domain
FROM agency_accounts
