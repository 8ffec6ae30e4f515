-- Date schedules per share, found by testing every day in and around its listing.
WITH listings AS (
    SELECT ticker, min(trade_date) AS first_day, max(trade_date) AS final_day FROM daily_prices GROUP BY ticker
),
days AS (
    SELECT *, first_day + elapsed::INTEGER AS d, d BETWEEN first_day AND final_day AS listed
    FROM (SELECT *, unnest(range(-600, final_day - first_day + 300)) AS elapsed FROM listings)
),
scheduled AS (
    SELECT ticker, d AS schedule_date, unnest([
        if(listed AND elapsed % 2 = 0, 'every_2_days', NULL),
        if(listed AND isodow(d) <= 5, 'business', NULL),
        if(listed AND isodow(d) = 7, 'sunday', NULL),
        if(listed AND isodow(d) = 5, 'friday', NULL),
        if(listed AND day(d) = 1, 'month_start', NULL),
        if(listed AND d = last_day(d), 'month_end', NULL),
        if(listed AND month(d) = 12 AND day(d) = 31, 'year_end', NULL),
        if(isodow(d) <= 5 AND elapsed BETWEEN 0 AND 36 * 7 - 1, 'next_180_business', NULL),
        if(isodow(d) = 5 AND final_day - d BETWEEN 0 AND 75 * 7 - 1, 'last_75_fridays', NULL)
    ]) AS schedule_name
    FROM days
)
SELECT ticker, schedule_name, schedule_date,
    row_number() OVER (PARTITION BY ticker, schedule_name ORDER BY schedule_date)::INTEGER AS step_no,
    EXISTS (SELECT 1 FROM daily_prices AS p WHERE p.ticker = s.ticker AND p.trade_date = s.schedule_date) AS has_row
FROM scheduled AS s
WHERE schedule_name IS NOT NULL
