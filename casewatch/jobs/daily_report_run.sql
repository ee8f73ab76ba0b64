WITH eligible AS (
    SELECT sagsuuid
    FROM building_cases c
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
    FROM eligible LEFT JOIN case_tasks USING (sagsuuid)
    WHERE afsluttetdato IS NULL AND fristdato IS NULL
),
time_only AS (
    SELECT sagsuuid
    FROM case_tasks
    WHERE sagsuuid IS NOT NULL AND lower(rtrim(status, ' ')) IN ('igang', 'i gang')
    GROUP BY sagsuuid
    HAVING bool_and(coalesce(lower(titel) LIKE '%tidsreg%', false))
),
pairs AS (
    SELECT sagsuuid
    FROM building_cases JOIN case_details USING (sagsuuid)
    WHERE sagsuuid IN (FROM undated_or_taskless)
),
sizes AS (
    SELECT 'undated_or_taskless' AS report, count(*) AS row_count, count(DISTINCT sagsuuid) AS case_count
    FROM pairs
    UNION ALL
    SELECT 'time_registration_only', count(*), count(DISTINCT sagsuuid)
    FROM pairs
    WHERE sagsuuid IN (FROM time_only)
)
SELECT report, '20250101 ' || report AS folder, row_count, case_count FROM sizes
