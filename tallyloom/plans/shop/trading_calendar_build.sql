-- The first trading year, with the orders of each day.
WITH years (year_label, year_start, year_end) AS (
    VALUES ('2025 - 26', DATE '2025-01-26', DATE '2026-01-31'), ('2026 - 27', DATE '2026-02-01', DATE '2027-02-06')
),
days AS (
    SELECT *, year_start + elapsed::INTEGER AS calendar_date, (elapsed // 7 + 1)::INTEGER AS week_number
    FROM (SELECT *, unnest(range(year_end - year_start + 1)) AS elapsed FROM years)
),
numbered AS (
    SELECT *, 1 + len(list_filter(
        [4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48, 53], lambda last_week: last_week < week_number
    ))::INTEGER AS trading_month_number
    FROM days
),
calendar AS (
    SELECT *,
        monthname(make_date(2000, trading_month_number % 12 + 1, 1)) AS month_name,
        left(year_label, 4)::INTEGER * 100 + trading_month_number AS year_and_month_sort,
        min(calendar_date) OVER trading_month AS month_start,
        max(calendar_date) OVER trading_month AS month_end
    FROM numbered
    WINDOW trading_month AS (PARTITION BY year_label, trading_month_number)
),
orders_per_day AS (
    SELECT make_timestamp(transaction_timestamp)::DATE AS calendar_date, count(DISTINCT order_id) AS order_count
    FROM shop_orders
    GROUP BY ALL
)
SELECT calendar_date, year_label,
    year_label || if(trading_month_number <= 6, ' - SS', ' - AW') AS year_and_season,
    year_label || if(trading_month_number <= 6, ' - H1', ' - H2') AS year_and_half,
    year_label || ' - Q' || ((trading_month_number + 2) // 3) AS year_and_quarter,
    year_label || ' - ' || if(month_name IN ('June', 'July'), month_name, left(month_name, 3)) AS year_and_month,
    year_and_month_sort, year_label || ' - W' || week_number AS year_and_week,
    202500 + week_number AS year_and_week_sort, year_start, year_end, trading_month_number, month_name, month_start,
    month_end, year_start + 7 * (week_number - 1) AS week_start, year_start + 7 * week_number - 1 AS week_end,
    week_number, dayname(calendar_date) AS day_name, dayofweek(calendar_date)::INTEGER + 1 AS day_of_week,
    (calendar_date - month_start + 1)::INTEGER AS day_of_trading_month, coalesce(order_count, 0) AS order_count
FROM calendar LEFT JOIN orders_per_day USING (calendar_date)
WHERE year_label = '2025 - 26'
