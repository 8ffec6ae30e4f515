-- The orders whose address belongs to no visitor.
WITH orphans AS (
    SELECT DISTINCT order_id, email, lower(regexp_replace(email, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS tidy_email
    FROM shop_orders ANTI JOIN shop_users USING (email)
    WHERE email IS NOT NULL
)
SELECT *, EXISTS (FROM shop_users WHERE shop_users.email = tidy_email) AS is_repairable FROM orphans
