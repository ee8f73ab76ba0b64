WITH cases AS (
    SELECT false AS is_later, * FROM building_cases
    UNION ALL BY NAME
    SELECT true AS is_later, * FROM building_cases ANTI JOIN case_changes USING (sagsuuid)
    UNION ALL BY NAME
    SELECT true AS is_later, * FROM case_changes
    QUALIFY row_number() OVER (PARTITION BY sagsuuid ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
),
tasks AS (
    SELECT false AS is_later, * FROM case_tasks
    UNION ALL BY NAME
    SELECT true AS is_later, * FROM case_tasks ANTI JOIN task_changes USING (task_id)
    UNION ALL BY NAME
    SELECT true AS is_later, * FROM task_changes
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
),
snapshots AS (
    SELECT 'building_cases' AS table_name, sagsuuid AS record_key, is_later,
        ['sagsbehandler_brugernavn', 'sagsdato', 'sagsnummer', 'tilstand', 'titel'] AS names,
        [sagsbehandler_brugernavn, sagsdato::VARCHAR, sagsnummer, tilstand, titel] AS cells
    FROM cases
    UNION ALL
    SELECT 'case_tasks', task_id::VARCHAR, is_later,
        ['afsluttetdato', 'fristdato', 'sagsuuid', 'startdato', 'status', 'titel'],
        [afsluttetdato::VARCHAR, fristdato::VARCHAR, sagsuuid, startdato::VARCHAR, status, titel]
    FROM tasks
),
records AS (
    SELECT table_name, record_key, names,
        list_sort(list(DISTINCT marked) FILTER (NOT is_later)) AS was,
        list_sort(list(DISTINCT marked) FILTER (is_later)) AS now
    FROM (SELECT *, [coalesce(':' || cell, '') FOR cell IN cells] AS marked FROM snapshots)
    GROUP BY ALL
)
SELECT
    table_name,
    record_key,
    CASE WHEN was IS NULL THEN 'insert' WHEN now IS NULL THEN 'delete' ELSE 'update' END AS operation,
    [
        names[n] FOR n IN range(1, len(names) + 1)
        IF list_sort(list_distinct([one[n] FOR one IN was])) <> list_sort(list_distinct([one[n] FOR one IN now]))
    ] AS changed_columns
FROM records
WHERE was IS DISTINCT FROM now
