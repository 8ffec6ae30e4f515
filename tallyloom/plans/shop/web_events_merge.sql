-- The history, and the first arrival of every visitor and instant that it lacks.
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
SELECT user_id, event_timestamp, event_name, device, traffic_source, len(items)::INTEGER AS item_count,
    'history' AS origin
FROM web_events
UNION ALL
SELECT user_id, event_timestamp, event_name, payload ->> 'device', payload ->> 'traffic_source',
    CASE WHEN json_type(payload, '$.items') = 'ARRAY' THEN json_array_length(payload, '$.items')::INTEGER END, 'update'
FROM good ANTI JOIN web_events USING (user_id, event_timestamp)
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_timestamp ORDER BY msg_timestamp, topic, msg_partition, msg_offset
) = 1
