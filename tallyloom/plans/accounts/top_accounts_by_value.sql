-- The ten accounts with the greatest lifetime value.
WITH valued AS (
    SELECT account_id, company, try_cast(digits AS DOUBLE) AS ltv_amount
    FROM (SELECT *, trim(replace(ltv, '£', ''), ' ') AS digits FROM agency_accounts)
    WHERE regexp_full_match(digits, '-?[0-9]+(\.[0-9]+)?')
)
SELECT account_id, row_number() OVER (ORDER BY ltv_amount DESC, account_id)::INTEGER AS place, company, ltv_amount
FROM valued
QUALIFY place <= 10
