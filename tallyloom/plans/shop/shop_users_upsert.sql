-- The newest version of each visitor.
SELECT user_id, user_first_touch_timestamp, email, updated,
    CASE WHEN NOT bool_or(feed = 'history') OVER visitor THEN 'inserted'
        WHEN feed = 'history' THEN 'kept' ELSE 'updated' END AS outcome
FROM shop_users
WINDOW visitor AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    visitor ORDER BY updated DESC, feed = 'history', email DESC NULLS LAST, user_first_touch_timestamp DESC NULLS LAST
) = 1
