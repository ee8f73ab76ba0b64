SELECT title_pattern, sagsuuid
FROM (SELECT *, unnest(['Tidsreg', 'Afventer', 'høring']) AS title_pattern FROM case_tasks)
WHERE lower(rtrim(status, ' ')) IN ('igang', 'i gang') AND sagsuuid IN (SELECT sagsuuid FROM building_cases)
GROUP BY title_pattern, sagsuuid
HAVING bool_and(coalesce(contains(lower(titel), lower(title_pattern)), false))
