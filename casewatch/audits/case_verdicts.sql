WITH unclosed AS (
    SELECT sagsuuid, (
        SELECT min(rule_id) FROM (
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
    ) AS hit
    FROM building_cases c
    WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
),
work AS (
    SELECT sagsuuid, coalesce(lower(titel) LIKE '%tidsreg%', false) AS registers_time
    FROM case_tasks
    WHERE lower(rtrim(status, ' ')) IN ('igang', 'i gang')
),
judged AS (
    SELECT sagsuuid, CASE
        WHEN NOT EXISTS (FROM unclosed WHERE sagsuuid = k.sagsuuid) THEN 'closed_state'
        WHEN NOT EXISTS (FROM unclosed WHERE sagsuuid = k.sagsuuid AND hit IS NULL) THEN 'excluded'
        WHEN NOT EXISTS (FROM case_details WHERE sagsuuid = k.sagsuuid AND afslutningsdato IS NULL)
            THEN 'no_open_detail'
        WHEN NOT EXISTS (FROM work WHERE sagsuuid = k.sagsuuid) THEN 'no_work'
        WHEN EXISTS (FROM work WHERE sagsuuid = k.sagsuuid AND NOT registers_time) THEN 'other_work'
        WHEN NOT EXISTS (FROM case_tasks WHERE sagsuuid = k.sagsuuid AND afsluttetdato IS NULL AND fristdato IS NULL)
            THEN 'all_dated'
        ELSE 'reported'
    END AS verdict
    FROM (SELECT DISTINCT sagsuuid FROM building_cases WHERE sagsuuid IS NOT NULL) k
)
SELECT sagsuuid, verdict, min(hit) FILTER (verdict = 'excluded') AS rule_id
FROM judged LEFT JOIN unclosed USING (sagsuuid)
GROUP BY sagsuuid, verdict
