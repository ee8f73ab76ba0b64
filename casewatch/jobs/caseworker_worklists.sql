WITH open_rows AS (
    SELECT *
    FROM building_cases
    WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
        AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
),
time_only AS (
    SELECT sagsuuid
    FROM case_tasks
    WHERE sagsuuid IS NOT NULL AND lower(rtrim(status, ' ')) IN ('igang', 'i gang')
    GROUP BY sagsuuid
    HAVING bool_and(coalesce(lower(titel) LIKE '%tidsreg%', false))
),
assigned AS (
    SELECT nullif(lower(trim(sagsbehandler_brugernavn, ' ')), '') AS sagsbehandler, sagsuuid, min(sagsdato) AS opened_at
    FROM open_rows SEMI JOIN time_only USING (sagsuuid)
    GROUP BY ALL
)
SELECT
    sagsbehandler,
    row_number() OVER (PARTITION BY sagsbehandler ORDER BY opened_at NULLS LAST, sagsuuid)::INTEGER AS list_no,
    sagsuuid,
    opened_at,
    count(*) OVER (PARTITION BY sagsbehandler) AS candidates
FROM assigned
WHERE sagsbehandler IS NOT NULL
QUALIFY list_no <= 10
