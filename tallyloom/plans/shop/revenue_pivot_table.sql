-- Revenue statistics by state and traffic source, across devices with and without a coupon.
WITH sales AS (
    SELECT geo.state, traffic_source, ecommerce.purchase_revenue_in_usd AS revenue,
        device || if(len(list_filter(items, lambda item: item.coupon IS NOT NULL)) > 0, '__coupon', '__plain') AS cell
    FROM web_events
    WHERE device IN ('phone', 'desktop', 'tablet') AND isfinite(ecommerce.purchase_revenue_in_usd)
        AND geo.state IS NOT NULL AND traffic_source IS NOT NULL
),
figures AS (
    SELECT state, traffic_source, cell, unnest(['sum', 'mean', 'count', 'min', 'max']) AS statistic,
        unnest([sum(revenue), avg(revenue), count(*), min(revenue), max(revenue)]) AS figure
    FROM sales
    GROUP BY state, traffic_source, cell
)
SELECT state, traffic_source, statistic,
    max(figure) FILTER (cell = 'phone__coupon') AS phone__coupon,
    max(figure) FILTER (cell = 'phone__plain') AS phone__plain,
    max(figure) FILTER (cell = 'desktop__coupon') AS desktop__coupon,
    max(figure) FILTER (cell = 'desktop__plain') AS desktop__plain,
    max(figure) FILTER (cell = 'tablet__coupon') AS tablet__coupon,
    max(figure) FILTER (cell = 'tablet__plain') AS tablet__plain,
    sum(figure) AS row_total
FROM figures
GROUP BY state, traffic_source, statistic
