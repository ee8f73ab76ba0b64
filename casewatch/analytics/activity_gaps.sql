-- Each task opens at its first day and closes the day after its last; a gap is where none is open.
WITH spans AS (
    SELECT sagsuuid, startdato::DATE AS first_day, least(afsluttetdato::DATE, DATE '2024-12-31') AS last_day
    FROM case_tasks
    WHERE sagsuuid IS NOT NULL AND NOT coalesce(lower(titel) LIKE '%tidsreg%', false) AND first_day <= last_day
),
steps AS (
    SELECT sagsuuid, unnest([first_day, last_day + 1]) AS step_day, unnest([1, -1]) AS step FROM spans
),
stretches AS (
    SELECT
        sagsuuid,
        step_day,
        sum(sum(step)) OVER in_time > 0 AS is_covered,
        lead(step_day) OVER in_time - step_day AS days
    FROM steps
    GROUP BY sagsuuid, step_day
    WINDOW in_time AS (PARTITION BY sagsuuid ORDER BY step_day)
)
SELECT
    sagsuuid,
    (sum(days) FILTER (is_covered))::BIGINT AS covered_days,
    count(*) FILTER (NOT is_covered) AS gaps,
    coalesce(max(days) FILTER (NOT is_covered), 0)::INTEGER AS longest_gap_days,
    first(step_day ORDER BY days DESC, step_day) FILTER (NOT is_covered) AS longest_gap_start
FROM stretches
WHERE days IS NOT NULL
GROUP BY sagsuuid
