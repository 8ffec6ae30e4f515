-- The four prices of each day as four rows.
WITH prices AS (
    SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, volume,
        CASE WHEN isfinite(COLUMNS('_price|adj_close')) THEN COLUMNS('_price|adj_close') END
    FROM daily_prices
)
SELECT ticker, trade_date, unnest(['open_price', 'high_price', 'low_price', 'close_price']) AS measure_name,
    unnest([open_price, high_price, low_price, close_price]) AS price
FROM prices
