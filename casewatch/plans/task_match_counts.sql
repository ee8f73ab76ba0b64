SELECT
    sagsuuid,
    count(*) AS in_progress,
    count(*) FILTER (lower(titel) LIKE '%tidsreg%') AS time_registration,
    count(*) - count(titel) AS untitled,
    time_registration = in_progress AS only_time_registration
FROM case_tasks
WHERE sagsuuid IS NOT NULL AND lower(rtrim(status, ' ')) IN ('igang', 'i gang')
GROUP BY sagsuuid
