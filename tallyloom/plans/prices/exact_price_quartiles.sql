-- The interpolated five-number summary of every price column.
WITH prices AS (
    SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, volume,
        CASE WHEN isfinite(COLUMNS('_price|adj_close')) THEN COLUMNS('_price|adj_close') END
    FROM daily_prices
),
cells AS (
    SELECT unnest(['open_price', 'high_price', 'low_price', 'close_price', 'volume', 'adj_close']) AS column_name,
        unnest([open_price, high_price, low_price, close_price, volume, adj_close]) AS cell
    FROM prices
    UNION ALL
    SELECT unnest(['open_price', 'high_price', 'low_price', 'close_price', 'volume', 'adj_close']), NULL
)
SELECT column_name, count(cell) AS value_count, min(cell) AS min_value, quantile_cont(cell, 0.25) AS q25,
    quantile_cont(cell, 0.5) AS median_value, quantile_cont(cell, 0.75) AS q75, max(cell) AS max_value
FROM cells
GROUP BY column_name
