-- Each order with its visitor and the quantity of each product.
WITH each_order AS (
    SELECT DISTINCT ON (order_id) *, make_timestamp(transaction_timestamp) AS ordered_at FROM shop_orders
),
owners AS (
    SELECT email, min(user_id) AS user_id FROM shop_users GROUP BY email
),
quantities AS (
    PIVOT (SELECT order_id, item.item_id, item.quantity FROM (SELECT order_id, unnest(items) AS item FROM each_order))
    ON item_id IN (
        'T_RIDGE_1' AS t_ridge_1, 'T_RIDGE_2' AS t_ridge_2, 'T_DOME_4' AS t_dome_4, 'T_DOME_6' AS t_dome_6,
        'B_LIGHT_S' AS b_light_s, 'B_LIGHT_L' AS b_light_l, 'B_POLAR_S' AS b_polar_s, 'B_POLAR_L' AS b_polar_l,
        'K_STOVE' AS k_stove, 'K_KETTLE' AS k_kettle, 'L_HEAD' AS l_head, 'L_CAMP' AS l_camp
    )
    USING sum(quantity)::BIGINT
)
SELECT order_id, user_id, transaction_timestamp, total_item_quantity, purchase_revenue_in_usd, unique_items,
    quantities.* EXCLUDE (order_id)
FROM each_order LEFT JOIN owners USING (email) LEFT JOIN quantities USING (order_id)
