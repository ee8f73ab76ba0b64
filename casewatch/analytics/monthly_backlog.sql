WITH openings AS (
    SELECT sagsuuid, date_trunc('month', min(sagsdato)) AS opens
    FROM building_cases
    WHERE sagsuuid IS NOT NULL
    GROUP BY sagsuuid
),
closings AS (
    SELECT sagsuuid, date_trunc('month', max(afslutningsdato)) AS last_closing
    FROM case_details
    GROUP BY sagsuuid
    HAVING count(afslutningsdato) = count(*)
),
cases AS (
    SELECT opens, CASE WHEN last_closing < opens THEN opens ELSE last_closing END AS closes
    FROM openings LEFT JOIN closings USING (sagsuuid)
)
SELECT
    month::DATE AS month_start,
    count(opens) FILTER (opens = month) AS opened,
    count(opens) FILTER (closes = month) AS closed,
    count(opens) FILTER (closes IS NULL OR closes > month) AS backlog
FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS months(month)
LEFT JOIN cases ON opens <= month
GROUP BY month
