WITH openings AS (
    SELECT sagsuuid, min(sagsdato)::DATE AS opened FROM building_cases WHERE year(sagsdato) > 1900 GROUP BY sagsuuid
),
closings AS (
    SELECT
        sagsuuid,
        min(nullif(lower(trim(sagsart, ' ')), '')) AS sagsart,
        max(coalesce(afslutningsdato::DATE, 'infinity')) AS closed
    FROM case_details
    GROUP BY sagsuuid
),
lives AS (
    SELECT sagsart, least(closed, DATE '2025-01-01') - opened AS days, closed <= DATE '2025-01-01' AS is_closed
    FROM openings JOIN closings USING (sagsuuid)
    WHERE days >= 0
),
-- Taken one at a time, closings first, a closing leaves (n - 1) / n of the n cases that were still seen.
steps AS (
    SELECT *, row_number() OVER (PARTITION BY sagsart ORDER BY days DESC, is_closed) AS seen FROM lives
),
curves AS (
    SELECT sagsart, age, count(*) AS cases, product(if(is_closed AND days <= age, (seen - 1) / seen, 1)) AS share,
        if(max(days) >= age OR share = 0, share, NULL) AS known_share
    FROM steps, unnest([90, 180, 365, 730]) AS ages(age)
    GROUP BY sagsart, age
)
SELECT
    sagsart,
    cases,
    max(known_share) FILTER (age = 90) AS open_after_90,
    max(known_share) FILTER (age = 180) AS open_after_180,
    max(known_share) FILTER (age = 365) AS open_after_365,
    max(known_share) FILTER (age = 730) AS open_after_730
FROM curves
GROUP BY sagsart, cases
