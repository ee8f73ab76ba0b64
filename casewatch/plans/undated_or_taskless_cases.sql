SELECT
    sagsuuid,
    CASE WHEN count(task_id) = 0 THEN 'no_task' ELSE 'undated_task' END AS reason,
    count(task_id) AS undated_rows
FROM (SELECT DISTINCT sagsuuid FROM building_cases WHERE sagsuuid IS NOT NULL)
LEFT JOIN case_tasks USING (sagsuuid)
WHERE afsluttetdato IS NULL AND fristdato IS NULL
GROUP BY sagsuuid
