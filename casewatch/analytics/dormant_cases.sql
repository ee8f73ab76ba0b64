WITH open_rows AS (
    SELECT *
    FROM building_cases
    WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
        AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
),
activity AS (
    SELECT sagsuuid, sagsdato::DATE AS active_on FROM building_cases
    UNION ALL
    SELECT sagsuuid, unnest([startdato, afsluttetdato])::DATE
    FROM case_tasks
    WHERE NOT coalesce(lower(titel) LIKE '%tidsreg%', false)
)
SELECT
    sagsuuid,
    max(active_on) FILTER (active_on <= DATE '2025-01-01') AS last_activity,
    (DATE '2025-01-01' - last_activity)::INTEGER AS idle_days
FROM activity SEMI JOIN open_rows USING (sagsuuid)
GROUP BY sagsuuid
HAVING idle_days IS NULL OR idle_days > 180
