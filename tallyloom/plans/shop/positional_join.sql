-- Orders beside purchase events, by position.
WITH till AS (
    SELECT row_number() OVER (ORDER BY order_id) - 1 AS row_position, *
    FROM (SELECT DISTINCT order_id, email FROM shop_orders)
),
site AS (
    SELECT row_number() OVER (ORDER BY event_timestamp, user_id) - 1 AS row_position, event_timestamp, user_id
    FROM web_events
    WHERE event_name = 'purchase'
)
SELECT row_position, order_id, email, event_timestamp, user_id FROM till FULL JOIN site USING (row_position)
