-- The three Python rules, in SQL.
SELECT account_id, (length(company) - length(replace(company, 'a', '')))::INTEGER AS letter_a_count,
    list_filter(string_split(company, ' '), lambda word: word <> '') AS company_words,
    CASE WHEN years_active >= 7 AND NOT isnan(years_active) THEN 'Established'
        WHEN plan_tier = 'premium' THEN 'Premium plan'
        WHEN total_purchase > 12000 AND NOT isnan(total_purchase) THEN 'Big spender'
        ELSE 'No comment' END AS remark
FROM agency_accounts
