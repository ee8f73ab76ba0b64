WITH marked_closed AS (
    SELECT DISTINCT sagsuuid FROM building_cases WHERE lower(rtrim(tilstand, ' ')) = 'afsluttet'
),
marked_open AS (
    SELECT DISTINCT sagsuuid FROM building_cases WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
)
SELECT sagsuuid, 'mixed_states' AS conflict FROM marked_closed JOIN marked_open USING (sagsuuid)
UNION ALL
SELECT sagsuuid, 'closed_without_date' FROM marked_closed
WHERE sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
UNION ALL
SELECT sagsuuid, 'open_with_date' FROM marked_open
WHERE sagsuuid IN (SELECT sagsuuid FROM case_details GROUP BY sagsuuid HAVING count(afslutningsdato) = count(*))
UNION ALL
SELECT sagsuuid, 'closed_with_work' FROM marked_closed
WHERE sagsuuid IN (SELECT sagsuuid FROM case_tasks WHERE lower(rtrim(status, ' ')) IN ('igang', 'i gang'))
