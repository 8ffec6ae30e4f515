-- Buying steps, visitors and revenue per traffic source and device.
SELECT traffic_source, device, count(*) AS event_count,
    count(*) FILTER (event_name = 'basket_add') AS basket_adds,
    count(*) FILTER (event_name = 'payment') AS payments,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    count(DISTINCT user_id) AS visitors,
    count(DISTINCT user_id) FILTER (event_name = 'purchase') AS buyers,
    buyers / visitors AS "conversion",
    coalesce(sum(ecommerce.purchase_revenue_in_usd)
        FILTER (event_name = 'purchase' AND isfinite(ecommerce.purchase_revenue_in_usd)), 0) AS revenue
FROM (SELECT DISTINCT * FROM web_events)
GROUP BY traffic_source, device
