-- Three features under three scalings.
WITH cells AS (
    SELECT account_id, feature, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM agency_accounts UNPIVOT INCLUDE NULLS (cell FOR feature IN (age, total_purchase, num_sites))
),
moments AS (
    SELECT feature, avg(x) AS mean, nullif(stddev_samp(x), 0) AS sd, min(x) AS low, max(x) AS high
    FROM cells
    GROUP BY feature
)
SELECT account_id, feature, coalesce(x / sd, x * 0) AS std_scaled,
    coalesce(100 * (x - low) / nullif(high - low, 0), x * 0) AS range_scaled,
    (x - mean) / sd * (mean / 4.1) + 1000 AS recentred
FROM cells JOIN moments USING (feature)
