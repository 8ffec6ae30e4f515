-- Count, mean, deviation and range as rows, with one column per measure.
WITH prices AS (
    SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, volume,
        CASE WHEN isfinite(COLUMNS('_price|adj_close')) THEN COLUMNS('_price|adj_close') END
    FROM daily_prices
),
measures AS (
    SELECT open_price, high_price, low_price, close_price, volume::DOUBLE AS volume, adj_close FROM prices
)
SELECT 'value_count' AS statistic, count(COLUMNS(*))::DOUBLE FROM measures
UNION ALL
SELECT 'mean_value', avg(COLUMNS(*)) FROM measures
UNION ALL
SELECT 'stddev_value', stddev_samp(COLUMNS(*)) FROM measures
UNION ALL
SELECT 'min_value', min(COLUMNS(*)) FROM measures
UNION ALL
SELECT 'max_value', max(COLUMNS(*)) FROM measures
