WITH cases AS (
    SELECT sagsuuid, min(sagsdato)::DATE AS opened FROM building_cases GROUP BY sagsuuid
),
leads AS (
    SELECT sagsuuid, 'decided_before_opened' AS problem, opened - afgoerelsedato::DATE AS days
    FROM cases JOIN case_details USING (sagsuuid)
    UNION ALL
    SELECT sagsuuid, 'closed_before_decided', afgoerelsedato::DATE - afslutningsdato::DATE
    FROM cases JOIN case_details USING (sagsuuid)
    UNION ALL
    SELECT sagsuuid, 'task_before_case', opened - startdato::DATE
    FROM cases JOIN case_tasks USING (sagsuuid)
    UNION ALL
    SELECT sagsuuid, 'finished_before_start', startdato::DATE - afsluttetdato::DATE
    FROM cases JOIN case_tasks USING (sagsuuid)
)
SELECT sagsuuid, problem, count(*) AS bad_rows, max(days)::INTEGER AS worst_days
FROM leads
WHERE days > 0
GROUP BY sagsuuid, problem
