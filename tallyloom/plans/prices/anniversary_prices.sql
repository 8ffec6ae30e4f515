-- The prices on every 12 April since 1991.
WITH prices AS (
    SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, volume,
        CASE WHEN isfinite(COLUMNS('_price|adj_close')) THEN COLUMNS('_price|adj_close') END
    FROM daily_prices
)
SELECT ticker, trade_date, year(trade_date)::INTEGER - 1991 AS years_since, close_price, volume
FROM prices
WHERE month(trade_date) = 4 AND day(trade_date) = 12 AND year(trade_date) >= 1991
