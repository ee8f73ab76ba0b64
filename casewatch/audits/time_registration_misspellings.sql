-- DuckDB counts edits in bytes, so each letter outside ASCII is first replaced by one byte.
SELECT
    title,
    levenshtein(regexp_replace(title, '[^[:ascii:]]', '?', 'g'), 'tidsregistrering')::INTEGER AS edits,
    count(*) AS task_rows,
    count(DISTINCT sagsuuid) AS cases
FROM (SELECT *, lower(trim(titel, ' ')) AS title FROM case_tasks)
WHERE lower(rtrim(status, ' ')) IN ('igang', 'i gang') AND title NOT LIKE '%tidsreg%'
GROUP BY title
HAVING edits <= 2
