WITH merged_tasks AS (
    SELECT * FROM case_tasks WHERE task_id NOT IN (SELECT task_id FROM task_changes)
    UNION ALL
    SELECT task_id, sagsuuid, status, titel, startdato, afsluttetdato, fristdato
    FROM task_changes
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
)
SELECT * FROM merged_tasks
