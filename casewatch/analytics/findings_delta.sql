WITH merged_cases AS (
    SELECT *, NULL::BIGINT AS change_id FROM building_cases ANTI JOIN case_changes USING (sagsuuid)
    UNION ALL
    SELECT sagsuuid, sagsnummer, sagsdato, titel, sagsbehandler_brugernavn, tilstand, change_id
    FROM case_changes
    QUALIFY row_number() OVER (PARTITION BY sagsuuid ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
),
merged_tasks AS (
    SELECT * FROM case_tasks WHERE task_id NOT IN (SELECT task_id FROM task_changes)
    UNION ALL
    SELECT task_id, sagsuuid, status, titel, startdato, afsluttetdato, fristdato
    FROM task_changes
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
),
time_only AS (
    SELECT sagsuuid
    FROM case_tasks
    WHERE sagsuuid IS NOT NULL AND lower(rtrim(status, ' ')) IN ('igang', 'i gang')
    GROUP BY sagsuuid
    HAVING bool_and(coalesce(lower(titel) LIKE '%tidsreg%', false))
),
before AS (
    SELECT sagsuuid FROM building_cases WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet' INTERSECT FROM time_only
),
unclosed AS (
    SELECT sagsuuid FROM merged_cases WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
),
work AS (
    SELECT sagsuuid, bool_and(coalesce(lower(titel) LIKE '%tidsreg%', false)) AS is_time_only
    FROM merged_tasks
    WHERE lower(rtrim(status, ' ')) IN ('igang', 'i gang')
    GROUP BY sagsuuid
),
after AS (
    SELECT sagsuuid FROM work SEMI JOIN unclosed USING (sagsuuid) WHERE is_time_only
)
SELECT
    coalesce(b.sagsuuid, a.sagsuuid) AS sagsuuid,
    CASE WHEN b.sagsuuid IS NULL THEN 'new' WHEN a.sagsuuid IS NULL THEN 'resolved' ELSE 'kept' END AS movement,
    CASE
        WHEN a.sagsuuid IS NOT NULL THEN NULL
        WHEN NOT EXISTS (FROM merged_cases WHERE sagsuuid = b.sagsuuid) THEN 'case_deleted'
        WHEN NOT EXISTS (FROM unclosed WHERE sagsuuid = b.sagsuuid) THEN 'case_closed'
        WHEN NOT EXISTS (FROM work WHERE sagsuuid = b.sagsuuid) THEN 'no_work'
        ELSE 'other_work'
    END AS cause
FROM before b FULL JOIN after a ON a.sagsuuid = b.sagsuuid
