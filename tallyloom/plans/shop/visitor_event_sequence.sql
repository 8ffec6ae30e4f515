-- Every event's number in its visitor's history, with that history's bounds.
SELECT user_id, row_number() OVER (visitor ORDER BY event_timestamp, event_name NULLS LAST) AS event_no,
    event_timestamp, event_name, min(event_timestamp) OVER visitor AS first_timestamp,
    max(event_timestamp) OVER visitor AS last_timestamp, count(*) OVER visitor AS event_total
FROM web_events
WINDOW visitor AS (PARTITION BY user_id)
