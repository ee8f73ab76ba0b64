WITH sizes AS (
    SELECT
        'building_cases' AS table_name,
        count(*) AS row_count,
        count(*) - count(sagsuuid) AS null_key_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM building_cases)) AS surplus_rows
    FROM building_cases
    UNION ALL
    SELECT
        'case_details' AS table_name,
        count(*) AS row_count,
        count(*) - count(sagsuuid) AS null_key_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_details)) AS surplus_rows
    FROM case_details
    UNION ALL
    SELECT
        'case_tasks' AS table_name,
        count(*) AS row_count,
        count(*) - count(sagsuuid) AS null_key_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_tasks)) AS surplus_rows
    FROM case_tasks
),
keys AS (
    SELECT table_name, sagsuuid, count(*) AS key_rows,
        EXISTS (FROM building_cases WHERE sagsuuid = k.sagsuuid) AS is_case
    FROM (
        SELECT 'building_cases' AS table_name, sagsuuid FROM building_cases
        UNION ALL SELECT 'case_details', sagsuuid FROM case_details
        UNION ALL SELECT 'case_tasks', sagsuuid FROM case_tasks
    ) k
    WHERE sagsuuid IS NOT NULL
    GROUP BY table_name, sagsuuid
)
SELECT
    table_name,
    row_count,
    null_key_rows,
    count(sagsuuid) AS distinct_keys,
    count(*) FILTER (key_rows > 1) AS repeated_keys,
    coalesce(max(key_rows), 0) AS max_rows_per_key,
    surplus_rows,
    coalesce(sum(key_rows) FILTER (NOT is_case), 0)::BIGINT AS orphan_rows,
    (SELECT count(DISTINCT sagsuuid) FROM building_cases) - count(*) FILTER (is_case) AS absent_cases
FROM sizes LEFT JOIN keys USING (table_name)
GROUP BY table_name, row_count, null_key_rows, surplus_rows
