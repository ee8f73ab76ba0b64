WITH open_rows AS (
    SELECT *
    FROM building_cases
    WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
        AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
)
SELECT
    sagsuuid,
    sagsbehandler,
    CASE WHEN sagsbehandler IS NULL THEN 'missing' WHEN username IS NULL THEN 'unknown' ELSE 'left' END AS reason,
    team
FROM (SELECT DISTINCT sagsuuid, nullif(lower(trim(sagsbehandler_brugernavn, ' ')), '') AS sagsbehandler FROM open_rows)
LEFT JOIN caseworkers ON username = sagsbehandler
WHERE is_active IS NOT TRUE
