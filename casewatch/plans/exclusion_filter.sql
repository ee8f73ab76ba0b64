SELECT *
FROM building_cases c
WHERE NOT EXISTS (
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
