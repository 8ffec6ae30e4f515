-- Present and distinct values of every column of three tables, compared as text.
WITH cells AS (
    SELECT 'agency_accounts' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM agency_accounts) ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'job_details', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM job_details) ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'daily_prices', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM daily_prices) ON COLUMNS(*) INTO NAME column_name VALUE cell)
),
sizes (table_name, row_count) AS (
    SELECT 'agency_accounts', count(*) FROM agency_accounts
    UNION ALL SELECT 'job_details', count(*) FROM job_details
    UNION ALL SELECT 'daily_prices', count(*) FROM daily_prices
),
typed AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS column_position, row_count,
        CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(split_part(data_type, ' ', 1)) END AS type_name,
        CASE WHEN data_type <> 'DOUBLE' THEN cell WHEN cell = '-0.0' THEN '0.0'
            WHEN cell NOT LIKE '%nan' THEN cell END AS known
    FROM information_schema.columns JOIN sizes USING (table_name) LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, column_position, type_name, row_count, count(known) AS present_count,
    count(DISTINCT known) AS distinct_count,
    distinct_count + (present_count < row_count)::INTEGER AS distinct_with_missing,
    distinct_with_missing = row_count AS is_unique
FROM typed
GROUP BY table_name, column_name, column_position, type_name, row_count
