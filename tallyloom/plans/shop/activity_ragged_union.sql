-- All visitor records, then all order records, numbered.
SELECT row_number() OVER (ORDER BY user_id, updated, email NULLS LAST) - 1 AS row_position, 'users' AS source_name,
    user_id, email, updated
FROM shop_users
UNION ALL BY NAME
SELECT (SELECT count(*) FROM shop_users) + row_number() OVER (ORDER BY order_id) - 1 AS row_position,
    'orders' AS source_name, order_id, email, transaction_timestamp
FROM shop_orders
