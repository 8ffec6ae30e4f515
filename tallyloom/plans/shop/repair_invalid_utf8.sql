-- Message texts without invalid bytes. The pattern walks the bytes in hexadecimal and keeps well-formed sequences.
WITH raw AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, try(from_base64(msg_value)) AS bytes
    FROM event_messages
    WHERE regexp_full_match(msg_value, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
),
repaired AS (
    SELECT *, unhex(regexp_replace(
        hex(bytes),
        '([0-7].|(?:C[2-F]|D.)[89AB].|(?:E0[AB]|E[1-CEF][89AB]|ED[89]).[89AB].'
        || '|(?:F0[9AB]|F[1-3][89AB]|F48).[89AB].[89AB].)|..',
        '\1', 'g'
    )) AS kept
    FROM raw
)
SELECT topic, msg_partition, msg_offset, decode(kept) AS clean_text,
    (octet_length(bytes) - octet_length(kept))::INTEGER AS bytes_dropped
FROM repaired
