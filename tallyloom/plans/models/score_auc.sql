-- The area under the ROC curve of four scores, from the rank sum of the positives.
WITH ranked AS (
    SELECT score_name, churn, rank() OVER (PARTITION BY score_name ORDER BY score)
        + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mean_rank
    FROM agency_accounts UNPIVOT (score FOR score_name IN (age, total_purchase, years_active, num_sites))
    WHERE churn IN (0, 1) AND isfinite(score)
)
SELECT score_name, count(*) FILTER (churn = 1) AS positives, count(*) FILTER (churn = 0) AS negatives,
    (sum(mean_rank * churn) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT unnest(['age', 'total_purchase', 'years_active', 'num_sites']) AS score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
