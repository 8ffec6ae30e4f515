-- The orders in every six hours of the days from the first order to the last.
WITH timed AS (
    SELECT DISTINCT order_id, make_timestamp(transaction_timestamp) AS ordered_at FROM shop_orders
),
slots AS (
    SELECT unnest(range(min(ordered_at)::DATE::TIMESTAMP, max(ordered_at)::DATE + INTERVAL 1 DAY, INTERVAL 6 HOUR))
        AS slot_start
    FROM timed
)
SELECT slot_start, count(order_id) AS order_count
FROM slots LEFT JOIN timed ON time_bucket(INTERVAL 6 HOUR, ordered_at) = slot_start
GROUP BY slot_start
