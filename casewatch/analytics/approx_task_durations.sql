WITH durations AS (
    SELECT lower(trim(titel, ' ')) AS title, count(*) AS tasks, list(days ORDER BY days) AS ascending
    FROM (SELECT titel, (afsluttetdato::DATE - startdato::DATE)::INTEGER AS days FROM case_tasks)
    WHERE days >= 0
    GROUP BY title
)
SELECT
    title,
    tasks,
    ascending[(50 * tasks + 99) // 100] AS p50_days,
    ascending[(90 * tasks + 99) // 100] AS p90_days,
    ascending[(99 * tasks + 99) // 100] AS p99_days,
    ascending[-1] AS max_days
FROM durations
