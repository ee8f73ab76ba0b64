WITH moments AS (
    SELECT DISTINCT sagsuuid, changed_at AS last_work_at
    FROM task_changes
    WHERE sagsuuid IS NOT NULL AND NOT is_deleted AND NOT coalesce(lower(titel) LIKE '%tidsreg%', false)
)
SELECT *, lead(last_work_at) OVER (PARTITION BY sagsuuid ORDER BY last_work_at) AS resumed_at
FROM moments
QUALIFY coalesce(resumed_at, (SELECT max(changed_at) FROM task_changes)) > last_work_at + INTERVAL 720 HOUR
