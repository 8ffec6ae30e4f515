-- Statistics of purchases and sites per industry and plan.
WITH accounts AS (
    SELECT industry, plan_tier, CASE WHEN isfinite(total_purchase) THEN total_purchase END AS purchase,
        CASE WHEN isfinite(num_sites) THEN num_sites END AS sites
    FROM agency_accounts
)
SELECT industry, plan_tier, count(*) AS row_count,
    sum(purchase) AS sum_total_purchase, avg(purchase) AS mean_total_purchase,
    stddev_samp(purchase) AS stddev_total_purchase, min(purchase) AS min_total_purchase,
    max(purchase) AS max_total_purchase,
    sum(sites) AS sum_num_sites, avg(sites) AS mean_num_sites, stddev_samp(sites) AS stddev_num_sites,
    min(sites) AS min_num_sites, max(sites) AS max_num_sites
FROM accounts
GROUP BY industry, plan_tier
