SELECT
    c.sagsuuid,
    trim(c.sagsnummer, ' ') AS sagsnummer,
    t.task_id,
    trim(t.status, ' ') AS status,
    trim(t.titel, ' ') AS task_title,
    t.afsluttetdato::DATE AS afsluttetdato,
    t.fristdato::DATE AS fristdato
FROM building_cases c LEFT JOIN case_tasks t ON c.sagsuuid = t.sagsuuid
WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
