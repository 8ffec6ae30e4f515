-- Distinct events and visitors per hour and event name.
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
SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start, event_name, count(*) AS event_count,
    count(DISTINCT user_id) AS visitors
FROM (SELECT DISTINCT user_id, event_timestamp, event_name FROM good)
GROUP BY hour_start, event_name
