SELECT lower(trim(titel, ' ')) AS title, count(*) AS task_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM case_tasks
WHERE titel IS NOT NULL AND lower(rtrim(status, ' ')) IN ('igang', 'i gang')
GROUP BY title
QUALIFY 100 * task_rows >= total_rows
