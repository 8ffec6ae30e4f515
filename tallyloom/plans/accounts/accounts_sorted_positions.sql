-- Each account's position under three sortings.
SELECT account_id,
    row_number() OVER (
        ORDER BY industry NULLS LAST, if(isnan(total_purchase), NULL, total_purchase) DESC NULLS LAST, account_id
    ) - 1 AS sorted_position,
    row_number() OVER (ORDER BY contact_name DESC NULLS FIRST, account_id) - 1 AS name_position,
    row_number() OVER (ORDER BY account_id) - 1 AS id_position
FROM agency_accounts
