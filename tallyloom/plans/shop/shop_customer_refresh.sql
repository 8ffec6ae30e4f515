-- Each visitor's current address, distinct events and orders.
WITH texts AS (
    SELECT try(decode(from_base64(msg_value))) AS text FROM event_messages
),
payloads AS (
    SELECT CASE WHEN json_valid(text) THEN text::JSON END AS payload FROM texts
),
distinct_events AS (
    SELECT user_id, event_timestamp, event_name FROM web_events
    UNION
    SELECT payload ->> 'user_id', try_cast(payload ->> 'event_timestamp' AS BIGINT), payload ->> 'event_name'
    FROM payloads
    WHERE json_type(payload, '$.user_id') = 'VARCHAR'
        AND json_type(payload, '$.event_timestamp') IN ('BIGINT', 'UBIGINT')
),
activity AS (
    SELECT user_id, count(*) AS event_count, make_timestamp(max(event_timestamp)) AS last_seen
    FROM distinct_events
    GROUP BY user_id
),
visitors AS (
    SELECT user_id, first(email ORDER BY updated DESC, feed = 'history', email DESC NULLS LAST) AS email
    FROM shop_users
    GROUP BY user_id
),
purchases AS (
    SELECT user_id, count(*) AS order_count, make_timestamp(max(transaction_timestamp)) AS last_ordered,
        sum(purchase_revenue_in_usd) FILTER (isfinite(purchase_revenue_in_usd)) AS lifetime_value
    FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders)
    LEFT JOIN (SELECT email, min(user_id) AS user_id FROM shop_users GROUP BY email) USING (email)
    GROUP BY user_id
)
SELECT user_id, email, coalesce(event_count, 0) AS event_count, last_seen, coalesce(order_count, 0) AS order_count,
    coalesce(lifetime_value, 0) AS lifetime_value, last_ordered
FROM visitors FULL JOIN activity USING (user_id) FULL JOIN purchases USING (user_id)
