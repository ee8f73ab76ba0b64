WITH cases AS (
    SELECT sagsuuid, min(sagsdato)::DATE AS opened FROM building_cases WHERE sagsuuid IS NOT NULL GROUP BY sagsuuid
),
details AS (
    SELECT
        sagsuuid,
        max(afgoerelsedato)::DATE AS decided,
        CASE WHEN count(afslutningsdato) = count(*) THEN max(afslutningsdato)::DATE END AS closed,
        list_sort(list_distinct(list(nullif(trim(sagsadresse, ' '), '')))) AS addresses
    FROM case_details
    GROUP BY sagsuuid
),
work AS (
    SELECT
        sagsuuid,
        count(DISTINCT task_id) AS tasks,
        count(DISTINCT task_id) FILTER (lower(rtrim(status, ' ')) IN ('igang', 'i gang')) AS tasks_in_progress,
        max(afsluttetdato)::DATE AS last_finished
    FROM case_tasks
    GROUP BY sagsuuid
)
SELECT
    sagsuuid, opened, decided, closed,
    coalesce(addresses, []) AS addresses,
    coalesce(tasks, 0) AS tasks,
    coalesce(tasks_in_progress, 0) AS tasks_in_progress,
    last_finished
FROM cases LEFT JOIN details USING (sagsuuid) LEFT JOIN work USING (sagsuuid)
