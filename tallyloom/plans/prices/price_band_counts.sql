-- Days per price band, and above or below the mean close.
WITH prices AS (
    SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, volume,
        CASE WHEN isfinite(COLUMNS('_price|adj_close')) THEN COLUMNS('_price|adj_close') END
    FROM daily_prices
),
classed AS (
    SELECT unnest(['band', 'mean']) AS scheme, unnest([
        CASE WHEN close_price <= 50 THEN 'Poor' WHEN close_price <= 100 THEN 'Satisfactory' ELSE 'Excellent' END,
        if(close_price >= (SELECT avg(close_price) FROM prices), 'Above Average', 'Below Average')
    ]) AS class_name
    FROM prices
    WHERE close_price IS NOT NULL
)
SELECT scheme, class_name, count(*) AS day_count, count(*) / (SELECT count(close_price) FROM prices) AS day_share
FROM classed
GROUP BY scheme, class_name
