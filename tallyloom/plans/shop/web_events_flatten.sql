-- The distinct events as plain columns.
SELECT user_id, make_timestamp(event_timestamp) AS event_time, event_name,
    make_timestamp(event_previous_timestamp) AS previous_time,
    make_timestamp(user_first_touch_timestamp) AS first_touch_time, device, traffic_source, geo.city, geo.state,
    ecommerce.purchase_revenue_in_usd, ecommerce.total_item_quantity, ecommerce.unique_items,
    len(items)::INTEGER AS item_count
FROM (SELECT DISTINCT * FROM web_events)
