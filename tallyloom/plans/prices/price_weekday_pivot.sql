-- One row per share and week, with each weekday's close.
WITH prices AS (
    SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, volume,
        CASE WHEN isfinite(COLUMNS('_price|adj_close')) THEN COLUMNS('_price|adj_close') END
    FROM daily_prices
)
SELECT ticker, trade_date - dayofweek(trade_date)::INTEGER AS week_start,
    max(close_price) FILTER (dayofweek(trade_date) = 1) AS monday,
    max(close_price) FILTER (dayofweek(trade_date) = 2) AS tuesday,
    max(close_price) FILTER (dayofweek(trade_date) = 3) AS wednesday,
    max(close_price) FILTER (dayofweek(trade_date) = 4) AS thursday,
    max(close_price) FILTER (dayofweek(trade_date) = 5) AS friday
FROM prices
WHERE dayofweek(trade_date) BETWEEN 1 AND 5
GROUP BY ticker, week_start
