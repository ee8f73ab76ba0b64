WITH seen_case_changes AS (
    FROM case_changes WHERE logged_at < DATE '2025-07-01'
),
seen_task_changes AS (
    FROM task_changes WHERE logged_at < DATE '2025-07-01'
),
updated_cases AS (
    SELECT * FROM building_cases ANTI JOIN seen_case_changes USING (sagsuuid)
    UNION ALL
    SELECT sagsuuid, sagsnummer, sagsdato, titel, sagsbehandler_brugernavn, tilstand
    FROM seen_case_changes
    QUALIFY row_number() OVER (PARTITION BY sagsuuid ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
),
updated_tasks AS (
    SELECT * FROM case_tasks ANTI JOIN seen_task_changes USING (task_id)
    UNION ALL
    SELECT task_id, sagsuuid, status, titel, startdato, afsluttetdato, fristdato
    FROM seen_task_changes
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
),
eligible AS (
    SELECT sagsuuid
    FROM updated_cases c
    WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
        AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
        AND NOT EXISTS (
            SELECT rule_id, value
            FROM (
                SELECT rule_id, match_kind, lower(match_text) AS text,
                    lower(CASE case_field
                        WHEN 'sagsnummer' THEN c.sagsnummer WHEN 'titel' THEN c.titel ELSE c.sagsbehandler_brugernavn
                    END) AS value
                FROM exclusion_rules
                WHERE case_field IN ('sagsnummer', 'titel', 'sagsbehandler_brugernavn')
                    AND match_kind IN ('contains', 'prefix', 'equals')
            )
            WHERE value IS NULL OR CASE match_kind
                WHEN 'contains' THEN contains(value, text)
                WHEN 'prefix' THEN starts_with(value, text)
                ELSE rtrim(value, ' ') = rtrim(text, ' ')
            END
        )
),
undated_or_taskless AS (
    SELECT sagsuuid
    FROM eligible LEFT JOIN updated_tasks USING (sagsuuid)
    WHERE afsluttetdato IS NULL AND fristdato IS NULL
),
time_only AS (
    SELECT sagsuuid
    FROM updated_tasks
    WHERE sagsuuid IS NOT NULL AND lower(rtrim(status, ' ')) IN ('igang', 'i gang')
    GROUP BY sagsuuid
    HAVING bool_and(coalesce(lower(titel) LIKE '%tidsreg%', false))
)
SELECT
    trim(c.sagsnummer, ' ') AS sagsnummer,
    c.sagsdato::DATE AS sagsdato,
    d.afgoerelsedato::DATE AS afgoerelsesdato,
    d.afslutningsdato::DATE AS afslutningsdato,
    trim(d.sagsadresse, ' ') AS sagsadresse,
    trim(c.titel, ' ') AS sagsoverskrift,
    trim(d.sagsart, ' ') AS sagsart,
    trim(c.sagsbehandler_brugernavn, ' ') AS sagsbehandler,
    trim(c.tilstand, ' ') AS tilstand
FROM updated_cases c JOIN case_details d USING (sagsuuid)
WHERE sagsuuid IN (FROM undated_or_taskless INTERSECT FROM time_only)
