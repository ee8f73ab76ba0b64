SELECT
    changed_at::DATE AS change_day,
    CASE
        WHEN is_deleted THEN 'deleted' WHEN lower(titel) LIKE '%tidsreg%' THEN 'time_registration' ELSE 'work'
    END AS activity,
    count(*) AS changes,
    count(*) FILTER (lower(rtrim(status, ' ')) IN ('igang', 'i gang')) AS in_progress,
    count(*) FILTER (logged_at > changed_at + INTERVAL 24 HOUR) AS late_changes
FROM (SELECT DISTINCT * FROM task_changes)
GROUP BY ALL
