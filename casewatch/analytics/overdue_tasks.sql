WITH open_rows AS (
    SELECT *
    FROM building_cases
    WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
        AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
)
SELECT sagsuuid, task_id, min(fristdato)::DATE AS deadline, (DATE '2025-01-01' - deadline)::INTEGER AS days_overdue
FROM case_tasks SEMI JOIN open_rows USING (sagsuuid)
WHERE lower(rtrim(status, ' ')) IN ('igang', 'i gang') AND afsluttetdato IS NULL AND fristdato < DATE '2025-01-01'
GROUP BY sagsuuid, task_id
