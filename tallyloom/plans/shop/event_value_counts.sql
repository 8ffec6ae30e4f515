-- Frequencies, shares, modes and order of first appearance of four event columns.
WITH cells AS (
    SELECT event_timestamp, unnest(['event_name', 'device', 'traffic_source', 'city']) AS column_name,
        unnest([event_name, device, traffic_source, geo.city]) AS column_value
    FROM web_events
)
SELECT column_name, column_value, count(*) AS row_count,
    nullif(count(column_value), 0) / sum(count(column_value)) OVER same_column AS row_share,
    column_value IS NOT NULL AND count(*) = max(count(column_value)) OVER same_column AS is_mode,
    row_number() OVER (same_column ORDER BY min(event_timestamp), column_value NULLS LAST) AS first_seen_no
FROM cells
GROUP BY column_name, column_value
WINDOW same_column AS (PARTITION BY column_name)
