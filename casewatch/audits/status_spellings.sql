WITH stored AS (
    SELECT 'task_status' AS origin, status AS raw_value, lower(rtrim(status, ' ')) IN ('igang', 'i gang') AS is_known
    FROM case_tasks
    UNION ALL
    SELECT 'case_state', tilstand, lower(rtrim(tilstand, ' ')) = 'afsluttet' FROM building_cases
)
SELECT
    origin,
    raw_value,
    regexp_replace(lower(raw_value), '[ \t\x{A0}-]', '', 'g') AS folded,
    row_count,
    coalesce(is_known, false) AS recognised,
    coalesce(NOT is_known AND folded = if(origin = 'task_status', 'igang', 'afsluttet'), false) AS missed
FROM (SELECT *, count(*) AS row_count FROM stored GROUP BY ALL)
