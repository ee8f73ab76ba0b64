WITH passing AS (
    SELECT DISTINCT sagsuuid, unnest(regexp_extract_all(lower(titel), '[\pL\pM]+')) AS word
    FROM building_cases c
    WHERE sagsuuid IS NOT NULL AND NOT EXISTS (
        FROM (
            SELECT match_kind, lower(match_text) AS text,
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
labels AS (
    SELECT sagsuuid, arg_max(is_noise, review_id) AS is_noise FROM case_reviews GROUP BY sagsuuid
)
SELECT
    word,
    count(*) FILTER (is_noise) AS noise_cases,
    count(*) FILTER (NOT is_noise) AS real_cases,
    count(*) - count(is_noise) AS unreviewed_cases,
    avg(is_noise::INTEGER) AS noise_share
FROM passing LEFT JOIN labels USING (sagsuuid)
GROUP BY word
HAVING noise_cases >= 2 AND noise_cases >= 4 * real_cases
