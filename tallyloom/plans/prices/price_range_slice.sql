-- One spring's prices from high to close, with the range of the days that did not fall.
WITH prices AS (
    SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, volume,
        CASE WHEN isfinite(COLUMNS('_price|adj_close')) THEN COLUMNS('_price|adj_close') END
    FROM daily_prices
)
SELECT ticker, trade_date, CASE WHEN close_price >= open_price THEN high_price - low_price END AS day_range,
    high_price, low_price, close_price
FROM prices
WHERE trade_date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'
