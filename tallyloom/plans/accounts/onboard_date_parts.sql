-- Onboarding dates and login times, parsed and taken apart.
WITH parsed AS (
    SELECT account_id,
        CASE
            WHEN regexp_full_match(onboard_date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(onboard_date, '%m/%d/%Y')
            WHEN regexp_full_match(onboard_date, '\d\d?/\d\d?/\d\d') THEN try_strptime(onboard_date, '%m/%d/%y')
            WHEN regexp_full_match(onboard_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                THEN try_strptime(onboard_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
        END AS t,
        CASE WHEN regexp_full_match(last_login_time, '(?i)(0?[1-9]|1[0-2]):[0-5]\d [AP]M')
            THEN try_strptime(last_login_time, '%I:%M %p')::TIME END AS login_time
    FROM agency_accounts
)
SELECT account_id, t AS onboarded_at, t::DATE AS onboarded_on, strftime(t, '%d-%m-%Y') AS date_text,
    year(t)::INTEGER AS year_no, month(t)::INTEGER AS month_no, day(t)::INTEGER AS day_no, hour(t)::INTEGER AS hour_no,
    dayofyear(t)::INTEGER AS day_of_year, dayname(t) AS day_name, day(t) = 1 AS is_month_start,
    t::DATE = last_day(t) AS is_month_end, day(t) = 1 AND month(t) IN (1, 4, 7, 10) AS is_quarter_start,
    epoch(login_time)::INTEGER AS login_seconds
FROM parsed
