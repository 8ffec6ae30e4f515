-- Each account's industry as codes and indicators, and a feature array with them.
WITH codes AS (
    SELECT industry, row_number() OVER (ORDER BY industry)::INTEGER - 1 AS sorted_code,
        row_number() OVER (ORDER BY count(*) DESC, industry)::INTEGER - 1 AS frequency_index,
        count(*) OVER () AS categories
    FROM agency_accounts
    WHERE industry IS NOT NULL
    GROUP BY industry
),
encoded AS (
    SELECT *, list_transform(range(categories - 1), lambda i: (i = frequency_index)::DOUBLE) AS one_hot FROM codes
)
SELECT account_id, coalesce(sorted_code, -1) AS sorted_code, frequency_index, one_hot,
    CASE WHEN one_hot IS NOT NULL AND isfinite(num_sites) AND isfinite(years_active)
        THEN [num_sites] || one_hot || [years_active] END AS features
FROM agency_accounts LEFT JOIN encoded USING (industry)
