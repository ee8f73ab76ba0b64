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
time_only AS (
    SELECT sagsuuid
    FROM case_tasks
    WHERE sagsuuid IS NOT NULL AND lower(rtrim(status, ' ')) IN ('igang', 'i gang')
    GROUP BY sagsuuid
    HAVING bool_and(coalesce(lower(titel) LIKE '%tidsreg%', false))
),
strictly_eligible AS (
    SELECT sagsuuid
    FROM building_cases c
    WHERE tilstand <> 'Afsluttet'
        AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
        AND NOT EXISTS (
            SELECT rule_id, value
            FROM (
                SELECT rule_id, match_kind, match_text AS text,
                    CASE case_field
                        WHEN 'sagsnummer' THEN c.sagsnummer WHEN 'titel' THEN c.titel ELSE c.sagsbehandler_brugernavn
                    END AS value
                FROM exclusion_rules
                WHERE case_field IN ('sagsnummer', 'titel', 'sagsbehandler_brugernavn')
                    AND match_kind IN ('contains', 'prefix', 'equals')
            )
            WHERE value IS NULL OR CASE match_kind
                WHEN 'contains' THEN contains(value, text)
                WHEN 'prefix' THEN starts_with(value, text)
                ELSE value = text
            END
        )
),
strictly_time_only AS (
    SELECT sagsuuid
    FROM case_tasks
    WHERE status IN ('Igang', 'I gang')
    GROUP BY sagsuuid
    HAVING bool_and(coalesce(contains(titel, 'Tidsreg'), false))
),
qualifying AS (
    SELECT sagsuuid, 'loose' AS mode FROM (FROM eligible INTERSECT FROM time_only)
    UNION ALL
    SELECT sagsuuid, 'strict' FROM (FROM strictly_eligible INTERSECT FROM strictly_time_only)
)
SELECT sagsuuid, min(mode) AS only_under
FROM qualifying
WHERE sagsuuid IN (SELECT sagsuuid FROM case_tasks WHERE afsluttetdato IS NULL AND fristdato IS NULL)
GROUP BY sagsuuid
HAVING count(*) = 1
