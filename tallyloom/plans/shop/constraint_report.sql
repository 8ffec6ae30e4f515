-- The rows that break each rule.
WITH tallies (rule_name, checked_rows, violating_rows) AS (
    SELECT 'account_key', count(*), count(*) FILTER (account_id IS NULL OR uses > 1)
    FROM (SELECT account_id, count(*) OVER (PARTITION BY account_id) AS uses FROM agency_accounts)
    UNION ALL
    SELECT 'order_key', count(*), count(*) FILTER (order_id IS NULL OR uses > 1)
    FROM (SELECT order_id, count(*) OVER (PARTITION BY order_id) AS uses FROM shop_orders)
    UNION ALL
    SELECT 'email_not_null', count(*), count(*) FILTER (email IS NULL) FROM agency_accounts
    UNION ALL
    SELECT 'email_unique', count(*), count(*) FILTER (uses > 1)
    FROM (SELECT count(email) OVER (PARTITION BY email) AS uses FROM agency_accounts)
    UNION ALL
    SELECT 'email_length', count(*), count(*) FILTER (length(email) > 250) FROM agency_accounts
    UNION ALL
    SELECT 'order_user', (SELECT count(*) FROM shop_orders), count(email)
    FROM shop_orders ANTI JOIN shop_users USING (email)
    UNION ALL
    SELECT 'event_user', (SELECT count(*) FROM web_events), count(user_id)
    FROM web_events ANTI JOIN shop_users USING (user_id)
)
SELECT *, violating_rows = 0 AS passed FROM tallies
