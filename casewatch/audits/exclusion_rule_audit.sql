WITH hits AS (
    SELECT
        rule_id,
        value,
        rule_id = min(rule_id) OVER (PARTITION BY row_no) AS is_first,
        count(*) OVER (PARTITION BY row_no) = 1 AS is_sole
    FROM (SELECT *, row_number() OVER () AS row_no FROM building_cases) c, LATERAL (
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
)
SELECT
    rule_id,
    count(value) AS matched_rows,
    count(is_first) - count(value) AS null_rows,
    count(*) FILTER (is_first) AS first_hit_rows,
    count(*) FILTER (is_sole) AS sole_hit_rows
FROM exclusion_rules LEFT JOIN hits USING (rule_id)
GROUP BY rule_id
