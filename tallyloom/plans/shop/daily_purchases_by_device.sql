-- Each day's purchase events per device.
SELECT make_timestamp(event_timestamp)::DATE AS event_date,
    nullif(count(*) FILTER (device = 'phone'), 0) AS phone,
    nullif(count(*) FILTER (device = 'desktop'), 0) AS desktop,
    nullif(count(*) FILTER (device = 'tablet'), 0) AS tablet,
    nullif(count(*) FILTER (device = 'tv'), 0) AS tv,
    nullif(count(*) FILTER (device = 'kiosk'), 0) AS kiosk,
    nullif(count(*) FILTER (device NOT IN ('phone', 'desktop', 'tablet', 'tv', 'kiosk')), 0) AS other_device,
    nullif(count(*) FILTER (device IS NULL), 0) AS no_device,
    count(*) AS day_total
FROM (SELECT DISTINCT * FROM web_events WHERE event_name = 'purchase')
GROUP BY event_date
