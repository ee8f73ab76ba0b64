WITH open_rows AS (
    SELECT *
    FROM building_cases
    WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
        AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
)
SELECT
    sagsuuid,
    CASE WHEN count(task_id) = 0 THEN 'no_activity' ELSE 'only_deadlines' END AS reason,
    min(fristdato)::DATE AS first_deadline
FROM (SELECT DISTINCT sagsuuid FROM open_rows)
LEFT JOIN (SELECT * FROM case_tasks WHERE afsluttetdato IS NULL) USING (sagsuuid)
GROUP BY sagsuuid
HAVING count(task_id) = count(fristdato)
