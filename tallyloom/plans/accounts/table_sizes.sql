-- The number of columns and rows of each table.
WITH sizes (table_name, row_count) AS (
    SELECT 'web_events', count(*) FROM web_events
    UNION ALL SELECT 'event_messages', count(*) FROM event_messages
    UNION ALL SELECT 'shop_users', count(*) FROM shop_users
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'shop_products', count(*) FROM shop_products
    UNION ALL SELECT 'job_search_pages', count(*) FROM job_search_pages
    UNION ALL SELECT 'job_details', count(*) FROM job_details
    UNION ALL SELECT 'skill_terms', count(*) FROM skill_terms
    UNION ALL SELECT 'feed_posts', count(*) FROM feed_posts
    UNION ALL SELECT 'daily_prices', count(*) FROM daily_prices
    UNION ALL SELECT 'agency_accounts', count(*) FROM agency_accounts
    UNION ALL SELECT 'meal_ratings', count(*) FROM meal_ratings
    UNION ALL SELECT 'documents', count(*) FROM documents
    UNION ALL SELECT 'customer', count(*) FROM customer
    UNION ALL SELECT 'nation', count(*) FROM nation
    UNION ALL SELECT 'region', count(*) FROM region
    UNION ALL SELECT 'orders', count(*) FROM orders
    UNION ALL SELECT 'lineitem', count(*) FROM lineitem
)
SELECT table_name, count(*)::INTEGER AS column_count, row_count
FROM sizes JOIN information_schema.columns USING (table_name)
GROUP BY table_name, row_count
