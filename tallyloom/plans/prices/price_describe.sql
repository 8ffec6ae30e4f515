-- Count, mean, deviation and range of every price column.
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
SELECT column_name, count(cell) AS value_count, avg(cell) AS mean_value, stddev_samp(cell) AS stddev_value,
    min(cell) AS min_value, max(cell) AS max_value, format('{:,.2f}', avg(cell)) AS mean_text,
    format('{:,.2f}', max(cell)) AS max_text
FROM cells
GROUP BY column_name
