-- The correlation of every two account measures, on the accounts that have both.
WITH measures AS (
    SELECT account_id, age, total_purchase, account_manager::DOUBLE AS account_manager, years_active, num_sites,
        avg_session_length, time_on_app, time_on_website, length_of_membership, yearly_amount_spent,
        churn::DOUBLE AS churn
    FROM agency_accounts
    -- One blank account keeps every pair in the result of an empty table.
    UNION ALL BY NAME SELECT NULL::BIGINT AS account_id
),
cells AS (
    SELECT account_id, column_name, CASE WHEN isfinite(cell) THEN cell END AS cell
    FROM measures UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (account_id))))
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.cell + b.cell) AS pair_count,
    nullif(corr(a.cell, b.cell), 'NaN'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b ON a.account_id IS NOT DISTINCT FROM b.account_id
GROUP BY column_a, column_b
