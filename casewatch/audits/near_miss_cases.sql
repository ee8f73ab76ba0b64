WITH open_rows AS (
    SELECT *
    FROM building_cases
    WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
        AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
),
work AS (
    SELECT *, coalesce(lower(titel) LIKE '%tidsreg%', false) AS registers_time
    FROM case_tasks SEMI JOIN open_rows USING (sagsuuid)
    WHERE lower(rtrim(status, ' ')) IN ('igang', 'i gang')
)
SELECT sagsuuid, min(task_id) AS task_id, min(trim(titel, ' ')) AS task_title, min(fristdato)::DATE AS deadline
FROM work
WHERE NOT registers_time AND sagsuuid IN (SELECT sagsuuid FROM work WHERE registers_time)
GROUP BY sagsuuid
HAVING count(DISTINCT work.task_id) = 1
