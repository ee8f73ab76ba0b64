WITH open_rows AS (
    SELECT *
    FROM building_cases
    WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
        AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
),
work AS (
    SELECT sagsuuid, bool_and(coalesce(lower(titel) LIKE '%tidsreg%', false)) AS time_only
    FROM case_tasks
    WHERE lower(rtrim(status, ' ')) IN ('igang', 'i gang')
    GROUP BY sagsuuid
)
SELECT
    sagsbehandler,
    team,
    count(*) AS open_cases,
    count(*) FILTER (time_only IS NULL) AS idle_cases,
    count(*) FILTER (time_only) AS time_only_cases,
    (idle_cases + time_only_cases) / open_cases AS stalled_share
FROM (SELECT DISTINCT sagsuuid, nullif(lower(trim(sagsbehandler_brugernavn, ' ')), '') AS sagsbehandler FROM open_rows)
LEFT JOIN work USING (sagsuuid)
LEFT JOIN caseworkers ON username = sagsbehandler
GROUP BY sagsbehandler, team
