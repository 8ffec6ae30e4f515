-- Order times shifted by calendar offsets, and the period boundaries around them.
WITH each_order AS (
    SELECT DISTINCT ON (order_id) *, make_timestamp(transaction_timestamp) AS ordered_at FROM shop_orders
)
SELECT order_id, ordered_at,
    ordered_at + INTERVAL 5 DAY AS plus_5_days,
    ordered_at + INTERVAL 3 MONTH AS plus_3_months,
    ordered_at - INTERVAL 1 YEAR AS minus_1_year,
    ordered_at + INTERVAL 15 MONTH + INTERVAL '2 days 14:23:12' AS plus_mixed,
    last_day(ordered_at::DATE + 1) AS next_month_end,
    date_trunc('month', ordered_at)::DATE - 1 AS previous_month_end,
    (date_trunc('quarter', ordered_at::DATE + 1) + INTERVAL 3 MONTH)::DATE - 1 AS next_quarter_end,
    date_trunc('quarter', ordered_at)::DATE - 1 AS previous_quarter_end,
    (date_trunc('quarter', ordered_at) + INTERVAL 3 MONTH)::DATE AS next_quarter_start,
    date_trunc('quarter', ordered_at::DATE - 1)::DATE AS previous_quarter_start,
    make_date(year(ordered_at::DATE + 1), 12, 31) AS next_year_end,
    make_date(year(ordered_at) + 1, 1, 1) AS next_year_start
FROM each_order
