WITH cells AS (
    SELECT 'building_cases' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM building_cases) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'case_details', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM case_details) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'case_tasks', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM case_tasks) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'building_cases' AS table_name, column_name FROM (DESCRIBE building_cases)
    UNION ALL
    SELECT 'case_details', column_name FROM (DESCRIBE case_details)
    UNION ALL
    SELECT 'case_tasks', column_name FROM (DESCRIBE case_tasks)
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(*) FILTER (cell <> trim(cell, ' ')) AS padded_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
