-- The days that closed below 500.
WITH prices AS (
    SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, volume,
        CASE WHEN isfinite(COLUMNS('_price|adj_close')) THEN COLUMNS('_price|adj_close') END
    FROM daily_prices
)
SELECT ticker, trade_date, close_price, high_price / nullif(volume, 0) AS hv_ratio,
    close_price - open_price AS day_change, coalesce(close_price < 200 AND open_price > 200, false) AS fell_through_200
FROM prices
WHERE close_price < 500
