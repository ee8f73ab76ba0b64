WITH month_ends AS (
    SELECT last_day(month) AS month_end, last_day(month - INTERVAL 1 MONTH) AS previous_end
    FROM range(TIMESTAMP '2017-12-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS months(month)
),
running AS (
    SELECT month_end, sagsuuid, bool_and(coalesce(lower(titel) LIKE '%tidsreg%', false)) AS time_only
    FROM month_ends
    JOIN case_tasks ON startdato::DATE <= month_end AND coalesce(afsluttetdato::DATE, 'infinity') > month_end
    GROUP BY month_end, sagsuuid
),
active AS (
    SELECT *
    FROM running r
    WHERE EXISTS (
        FROM case_details WHERE sagsuuid = r.sagsuuid AND coalesce(afslutningsdato::DATE, 'infinity') > r.month_end
    )
)
SELECT
    m.month_end,
    count(now.sagsuuid) AS active_cases,
    count(*) FILTER (now.time_only) AS time_only_cases,
    count(*) FILTER (now.time_only AND before.time_only IS NOT TRUE) AS newly_time_only
FROM month_ends m
LEFT JOIN active now ON now.month_end = m.month_end
LEFT JOIN active before ON before.month_end = m.previous_end AND before.sagsuuid = now.sagsuuid
WHERE m.month_end > DATE '2018-01-01'
GROUP BY m.month_end
