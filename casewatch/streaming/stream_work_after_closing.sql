SELECT DISTINCT
    c.change_id AS case_change_id,
    t.change_id AS task_change_id,
    sagsuuid,
    task_id,
    c.changed_at AS closed_at,
    t.changed_at AS worked_at
FROM case_changes c JOIN task_changes t USING (sagsuuid)
WHERE NOT c.is_deleted AND lower(rtrim(tilstand, ' ')) = 'afsluttet'
    AND NOT t.is_deleted AND lower(rtrim(status, ' ')) IN ('igang', 'i gang')
    AND t.changed_at > c.changed_at AND t.changed_at <= c.changed_at + INTERVAL 720 HOUR
