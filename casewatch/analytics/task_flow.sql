WITH steps AS (
    SELECT DISTINCT sagsuuid, startdato, task_id, lower(trim(titel, ' ')) AS title
    FROM case_tasks
    WHERE sagsuuid IS NOT NULL AND startdato IS NOT NULL AND NOT contains(lower(titel), 'tidsreg')
),
moves AS (
    SELECT sagsuuid, title, lead(title) OVER w AS next_title, (lead(startdato) OVER w)::DATE - startdato::DATE AS days
    FROM steps
    WINDOW w AS (PARTITION BY sagsuuid ORDER BY startdato, task_id, title)
)
SELECT
    title,
    next_title,
    count(*) AS step_count,
    count(DISTINCT sagsuuid) AS cases,
    count(DISTINCT sagsuuid) FILTER (
        sagsuuid IN (SELECT sagsuuid FROM building_cases WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet')
    ) AS unclosed_cases,
    avg(days) AS mean_days
FROM moves
GROUP BY title, next_title
