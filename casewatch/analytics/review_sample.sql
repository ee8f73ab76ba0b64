WITH open_rows AS (
    SELECT *
    FROM building_cases
    WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
        AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
)
SELECT
    sagsbehandler,
    row_number() OVER (PARTITION BY sagsbehandler ORDER BY sha256('20250101:' || sagsuuid))::INTEGER AS draw_no,
    sagsuuid,
    count(*) OVER (PARTITION BY sagsbehandler) AS population
FROM (SELECT DISTINCT sagsuuid, nullif(lower(trim(sagsbehandler_brugernavn, ' ')), '') AS sagsbehandler FROM open_rows)
QUALIFY draw_no <= 5
