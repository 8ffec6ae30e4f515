-- Each share's figures per year and per month of the year.
WITH prices AS (
    SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, volume,
        CASE WHEN isfinite(COLUMNS('_price|adj_close')) THEN COLUMNS('_price|adj_close') END
    FROM daily_prices
),
periods AS (
    SELECT *, unnest(['year', 'month']) AS period_kind,
        unnest([year(trade_date), month(trade_date)])::INTEGER AS period_no
    FROM prices
)
SELECT ticker, period_kind, period_no, count(*) AS day_count, max(high_price) AS max_high,
    avg(close_price) AS mean_close,
    product(close_price / open_price) FILTER (close_price > 0 AND open_price > 0) AS growth
FROM periods
GROUP BY ticker, period_kind, period_no
