WITH open_rows AS (
    SELECT *
    FROM building_cases
    WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
        AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
),
ages AS (
    SELECT sagsuuid, DATE '2025-01-01' - min(sagsdato)::DATE AS age
    FROM building_cases SEMI JOIN open_rows USING (sagsuuid)
    GROUP BY sagsuuid
),
aged AS (
    SELECT
        min(nullif(lower(trim(sagsart, ' ')), '')) AS sagsart,
        CASE
            WHEN age IS NULL THEN 'unknown'
            WHEN age > 730 THEN 'over_730'
            WHEN age > 365 THEN '366_730'
            WHEN age > 90 THEN '91_365'
            ELSE 'to_90'
        END AS age_band
    FROM ages JOIN case_details USING (sagsuuid)
    GROUP BY sagsuuid, age
)
SELECT 'band' AS grain, sagsart, age_band, count(*) AS cases FROM aged GROUP BY sagsart, age_band
UNION ALL
SELECT 'type', sagsart, NULL, count(*) FROM aged GROUP BY sagsart
UNION ALL
SELECT 'total', NULL, NULL, count(*) FROM aged
