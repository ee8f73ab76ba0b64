WITH runs AS (
    SELECT make_date(2025, month::INTEGER, 1) AS run_date FROM range(1, 8) AS months(month)
),
seen AS (
    SELECT *
    FROM runs JOIN task_changes ON logged_at < run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, task_id ORDER BY changed_at DESC, change_id DESC) = 1
),
tasks AS (
    SELECT run_date, sagsuuid, status, titel FROM seen WHERE NOT is_deleted
    UNION ALL
    SELECT run_date, sagsuuid, status, titel
    FROM (SELECT *, unnest((SELECT list(run_date) FROM runs)) AS run_date FROM case_tasks)
    ANTI JOIN seen USING (run_date, task_id)
),
flagged AS (
    SELECT run_date, sagsuuid
    FROM tasks
    WHERE sagsuuid IS NOT NULL AND lower(rtrim(status, ' ')) IN ('igang', 'i gang')
    GROUP BY run_date, sagsuuid
    HAVING bool_and(coalesce(lower(titel) LIKE '%tidsreg%', false))
)
SELECT
    sagsuuid,
    min(run_date) AS first_seen,
    max(run_date) AS last_seen,
    count(*)::INTEGER AS times_seen,
    max(run_date) = DATE '2025-07-01' AS is_current
FROM flagged
GROUP BY sagsuuid
