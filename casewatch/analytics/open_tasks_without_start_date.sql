WITH open_rows AS (
    SELECT *
    FROM building_cases
    WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
        AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
)
SELECT
    sagsuuid,
    count(DISTINCT task_id) AS unstarted_tasks,
    count(DISTINCT task_id) FILTER (lower(rtrim(status, ' ')) IN ('igang', 'i gang')) AS marked_in_progress,
    min(fristdato)::DATE AS first_deadline
FROM case_tasks SEMI JOIN open_rows USING (sagsuuid)
WHERE afsluttetdato IS NULL AND startdato IS NULL
GROUP BY sagsuuid
