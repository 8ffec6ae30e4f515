-- Revenue per order date and region, with a total row.
WITH sales AS (
    SELECT o_orderdate::DATE AS order_date, r_name, CASE WHEN isfinite(o_totalprice) THEN o_totalprice END AS price
    FROM orders
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
),
days AS (
    SELECT order_date, count(*) AS order_count,
        sum(price) FILTER (r_name = 'AFRICA') AS africa,
        sum(price) FILTER (r_name = 'AMERICA') AS america,
        sum(price) FILTER (r_name = 'ASIA') AS asia,
        sum(price) FILTER (r_name = 'EUROPE') AS europe,
        sum(price) FILTER (r_name = 'MIDDLE EAST') AS middle_east,
        sum(price) FILTER (r_name IS NULL) AS no_region,
        coalesce(sum(price), 0) AS row_total
    FROM sales
    GROUP BY order_date
)
SELECT 'day' AS row_kind, * FROM days
UNION ALL
SELECT 'total', NULL, coalesce(sum(COLUMNS(* EXCLUDE order_date)), 0) FROM days
