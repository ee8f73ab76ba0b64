WITH openings AS (
    SELECT sagsuuid, min(sagsdato)::DATE AS opened FROM building_cases WHERE year(sagsdato) > 1900 GROUP BY sagsuuid
),
decisions AS (
    SELECT sagsuuid, nullif(lower(trim(sagsart, ' ')), '') AS case_type, min(afgoerelsedato)::DATE AS decided
    FROM case_details
    WHERE year(afgoerelsedato) > 1900
    GROUP BY ALL
)
SELECT
    case_type AS sagsart,
    year(decided)::INTEGER AS decision_year,
    count(*) AS cases,
    avg(decided - opened) AS mean_days,
    quantile_cont(decided - opened, 0.5) AS median_days,
    quantile_cont(decided - opened, 0.9) AS p90_days
FROM openings JOIN decisions USING (sagsuuid)
WHERE decided >= opened
GROUP BY ALL
