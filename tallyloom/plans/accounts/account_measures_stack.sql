-- The present values of each account's measures, with the positions of their columns.
WITH measures AS (
    SELECT column_name AS measure_name, (ordinal_position - 1)::INTEGER AS source_position,
        (row_number() OVER (ORDER BY column_name) - 1)::INTEGER AS sorted_position
    FROM information_schema.columns
    WHERE table_name = 'agency_accounts' AND (ordinal_position BETWEEN 9 AND 13 OR ordinal_position BETWEEN 17 AND 21)
)
SELECT account_id, measure_name, source_position, sorted_position, measure_value
FROM agency_accounts UNPIVOT (
    measure_value FOR measure_name IN (
        age, total_purchase, account_manager, years_active, num_sites,
        avg_session_length, time_on_app, time_on_website, length_of_membership, yearly_amount_spent
    )
)
JOIN measures USING (measure_name)
WHERE NOT isnan(measure_value)
