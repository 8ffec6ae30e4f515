-- Positional slices of the history in order of date and share.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY trade_date, ticker) - 1 AS row_position, count(*) OVER () AS n
    FROM (SELECT DISTINCT ticker, trade_date FROM daily_prices)
),
sliced AS (
    SELECT *, unnest([
        if(row_position < 5, 'head', NULL),
        if(row_position >= n - 5, 'tail', NULL),
        if(row_position IN (100, 200, 300), 'picked', NULL),
        if(row_position BETWEEN 700 AND 4999, 'range', NULL),
        if(row_position BETWEEN n - 10 AND n - 6, 'from_end', NULL)
    ]) AS slice_name
    FROM numbered
)
SELECT slice_name, row_position, ticker, trade_date FROM sliced WHERE slice_name IS NOT NULL
