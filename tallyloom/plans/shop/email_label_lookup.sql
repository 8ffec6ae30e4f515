-- Every visitor record with each order's address, or 'unknown'.
SELECT order_id, requests.email, user_id IS NOT NULL AS is_found, coalesce(user_id, 'unknown') AS user_id, updated
FROM (SELECT DISTINCT order_id, email FROM shop_orders) AS requests
LEFT JOIN shop_users USING (email)
