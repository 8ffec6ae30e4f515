-- The seconds from first touch to purchase, per traffic source.
WITH purchases AS (
    SELECT DISTINCT *, (event_timestamp - user_first_touch_timestamp) / 1e6 AS seconds
    FROM web_events
    WHERE event_name = 'purchase'
)
SELECT traffic_source, count(seconds) AS timed_purchases,
    count(*) FILTER (seconds <= epoch(INTERVAL '3 days 12 hours')) AS prompt_purchases,
    min(seconds) AS shortest_seconds, max(seconds) AS longest_seconds, avg(seconds) AS mean_seconds
FROM purchases
GROUP BY traffic_source
