-- The event of every readable message.
WITH texts AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, msg_timestamp, try(decode(from_base64(msg_value))) AS text
    FROM event_messages
),
payloads AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS payload FROM texts
),
good AS (
    SELECT *,
        payload ->> 'user_id' AS user_id,
        try_cast(payload ->> 'event_timestamp' AS BIGINT) AS event_timestamp,
        payload ->> 'event_name' AS event_name
    FROM payloads
    WHERE json_type(payload, '$.user_id') = 'VARCHAR'
        AND json_type(payload, '$.event_timestamp') IN ('BIGINT', 'UBIGINT')
)
SELECT topic, msg_partition, msg_offset, user_id, make_timestamp(event_timestamp) AS event_time, event_name,
    payload ->> 'device' AS device, payload ->> 'traffic_source' AS traffic_source, payload ->> '$.geo.city' AS city,
    try_cast(payload ->> '$.ecommerce.purchase_revenue_in_usd' AS DOUBLE) AS revenue,
    CASE WHEN json_type(payload, '$.items') = 'ARRAY'
        THEN list_transform(json_extract(payload, '$.items[*]'), lambda item: (item ->> 'item_id')) END AS item_ids
FROM good
