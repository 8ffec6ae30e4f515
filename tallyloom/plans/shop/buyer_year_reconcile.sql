-- Each buyer's orders and revenue before and from 2026-02-01.
WITH each_order AS (
    SELECT DISTINCT ON (order_id) *, make_timestamp(transaction_timestamp) AS ordered_at FROM shop_orders
),
sided AS (
    SELECT email, ordered_at < TIMESTAMP '2026-02-01' AS is_left,
        if(isfinite(purchase_revenue_in_usd), purchase_revenue_in_usd, 0) AS revenue
    FROM each_order
)
SELECT email,
    CASE WHEN bool_and(is_left) THEN 'left_only' WHEN bool_or(is_left) THEN 'both' ELSE 'right_only' END AS side,
    nullif(count(*) FILTER (is_left), 0) AS orders_left, nullif(count(*) FILTER (NOT is_left), 0) AS orders_right,
    sum(revenue) FILTER (is_left) AS revenue_left, sum(revenue) FILTER (NOT is_left) AS revenue_right
FROM sided
GROUP BY email
