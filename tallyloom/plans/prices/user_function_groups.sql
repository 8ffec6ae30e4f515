-- Each share's two busiest days.
SELECT ticker, row_number() OVER (same_share ORDER BY volume DESC, trade_date)::INTEGER AS place, trade_date, volume,
    volume / nullif(sum(volume) OVER same_share, 0) AS volume_share
FROM (SELECT DISTINCT ticker, trade_date, volume FROM daily_prices WHERE volume IS NOT NULL)
WINDOW same_share AS (PARTITION BY ticker)
QUALIFY place <= 2
