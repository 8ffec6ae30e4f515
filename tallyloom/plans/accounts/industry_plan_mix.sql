-- Each industry's accounts per plan.
SELECT industry,
    count(*) FILTER (plan_tier = 'basic') AS basic_accounts,
    count(*) FILTER (plan_tier = 'plus') AS plus_accounts,
    count(*) FILTER (plan_tier = 'premium') AS premium_accounts,
    CASE WHEN basic_accounts > 0 THEN premium_accounts / basic_accounts END AS premium_per_basic
FROM agency_accounts
GROUP BY industry
