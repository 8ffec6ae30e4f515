-- Lines of the same buyer and product in consecutive weeks.
WITH each_order AS (
    SELECT DISTINCT ON (order_id) *, make_timestamp(transaction_timestamp) AS ordered_at FROM shop_orders
),
lines AS (
    SELECT order_id, email, ordered_at::DATE - dayofweek(ordered_at)::INTEGER AS week_start,
        generate_subscripts(items, 1)::INTEGER AS line_no, unnest(items, recursive := true)
    FROM each_order
)
SELECT a.order_id AS order_id_first, a.line_no AS line_no_first, b.order_id AS order_id_second,
    b.line_no AS line_no_second, a.email, a.item_id, a.week_start, a.quantity AS quantity_first,
    b.quantity AS quantity_second
FROM lines AS a JOIN lines AS b ON a.email = b.email AND a.item_id = b.item_id AND b.week_start = a.week_start + 7
