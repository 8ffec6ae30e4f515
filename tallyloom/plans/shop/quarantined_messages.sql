-- The messages without a usable event, each with its first problem.
WITH raw AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, msg_value,
        CASE WHEN regexp_full_match(msg_value, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
            THEN try(from_base64(msg_value)) END AS bytes
    FROM event_messages
),
payloads AS (
    SELECT *, try(decode(bytes)) AS text, CASE WHEN json_valid(text) THEN text END AS payload FROM raw
),
judged AS (
    SELECT topic, msg_partition, msg_offset, msg_value,
        CASE
            WHEN msg_value IS NULL THEN 'no value'
            WHEN bytes IS NULL THEN 'not base64'
            WHEN text IS NULL THEN 'not UTF-8'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'not a JSON object'
            WHEN json_type(payload, '$.user_id') IS DISTINCT FROM 'VARCHAR' THEN 'no string user_id'
            WHEN coalesce(json_type(payload, '$.event_timestamp'), '') NOT IN ('BIGINT', 'UBIGINT')
                THEN 'no integer event_timestamp'
        END AS problem
    FROM payloads
)
SELECT * FROM judged WHERE problem IS NOT NULL
