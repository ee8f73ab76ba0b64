SELECT *
FROM building_cases
WHERE sagsuuid IN (SELECT sagsuuid FROM case_tasks WHERE lower(rtrim(status, ' ')) IN ('igang', 'i gang'))
