-- Each visitor's events from the first basket add to the first purchase.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, event_name NULLS LAST) AS event_no
    FROM web_events
),
bounds AS (
    SELECT user_id, min(event_no) FILTER (event_name = 'basket_add') AS first_no,
        min(event_no) FILTER (event_name = 'purchase') AS last_no
    FROM numbered
    GROUP BY user_id
)
SELECT user_id, event_no - first_no + 1 AS step_no, event_timestamp, event_name
FROM numbered JOIN bounds USING (user_id)
WHERE event_no BETWEEN first_no AND last_no
