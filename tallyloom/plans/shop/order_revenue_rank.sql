-- Average ranks of all orders by revenue.
WITH revenues AS (
    SELECT DISTINCT order_id, CASE WHEN isfinite(purchase_revenue_in_usd) THEN purchase_revenue_in_usd END AS revenue
    FROM shop_orders
),
tied AS (
    SELECT *, CASE WHEN revenue IS NOT NULL THEN (count(*) OVER (PARTITION BY revenue) - 1) / 2 END AS half_of_ties
    FROM revenues
)
SELECT order_id, revenue,
    rank() OVER (ORDER BY revenue DESC NULLS LAST) + half_of_ties AS rank_descending,
    rank() OVER (ORDER BY revenue NULLS LAST) + half_of_ties AS rank_ascending,
    floor(rank_descending)::BIGINT AS rank_whole
FROM tied
