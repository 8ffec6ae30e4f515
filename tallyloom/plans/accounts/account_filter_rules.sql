-- The accounts that meet each selection rule.
WITH accounts AS (
    SELECT *, lower(contact_title) AS title,
        CASE WHEN regexp_full_match(last_login_time, '(?i)(0?[1-9]|1[0-2]):[0-5]\d [AP]M')
            THEN try_strptime(last_login_time, '%I:%M %p')::TIME END AS login_time
    FROM agency_accounts
),
tested AS (
    SELECT account_id,
        (account_manager = 1 AND total_purchase > 12000 AND NOT isnan(total_purchase))
            OR (years_active > 8 AND NOT isnan(years_active)) AS big_or_old,
        (age < 40) IS NOT TRUE AS not_young,
        industry IN ('legal', 'media', 'travel') AS listed,
        (industry IN ('retail', 'finance')) IS NOT TRUE AS not_dropped,
        contact_name IS NULL AND company IS NOT NULL AS nameless,
        num_sites BETWEEN 7 AND 9 AS mid_sites,
        login_time BETWEEN TIME '08:30:00' AND TIME '12:00:00' AS morning,
        contains(title, 'media') OR contains(title, 'press') AS media_title,
        title LIKE 'senior%' AS senior,
        title LIKE '%iv' AS grade_four,
        industry IS NOT NULL AND company IS NOT NULL
            AND [industry, company] BETWEEN ['finance', 'M'] AND ['media', 'F'] AS key_range
    FROM accounts
)
SELECT rule_name, account_id
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (account_id)) INTO NAME rule_name VALUE is_met)
WHERE is_met
