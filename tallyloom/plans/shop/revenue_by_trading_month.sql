-- Orders, buyers and revenue per 4-5-4 trading month.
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
each_order AS (
    SELECT DISTINCT ON (order_id) *, make_timestamp(transaction_timestamp) AS ordered_at FROM shop_orders
)
SELECT coalesce(year_and_month_sort, 0) AS year_and_month_sort, year_label, month_name, count(*) AS order_count,
    count(DISTINCT email) AS buyers, sum(if(isfinite(purchase_revenue_in_usd), purchase_revenue_in_usd, 0)) AS revenue
FROM each_order LEFT JOIN calendar ON calendar_date = ordered_at::DATE
GROUP BY ALL
