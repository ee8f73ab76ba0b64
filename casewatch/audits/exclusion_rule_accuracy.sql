WITH screened AS (
    SELECT sagsuuid, (
        SELECT list({'rule_id': rule_id, 'by_null': value IS NULL})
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
    ) AS hits
    FROM building_cases c
    WHERE sagsuuid IS NOT NULL
),
passing AS (
    SELECT DISTINCT sagsuuid FROM screened WHERE hits IS NULL
),
charged AS (
    SELECT sagsuuid, hit.rule_id, bool_or(NOT hit.by_null) AS by_text, bool_or(hit.by_null) AS by_null,
        bool_or(len(hits) = 1) AS alone
    FROM (SELECT sagsuuid, hits, unnest(hits) AS hit FROM screened ANTI JOIN passing USING (sagsuuid))
    GROUP BY ALL
    UNION ALL
    SELECT sagsuuid, NULL, true, false, false FROM passing
),
labels AS (
    SELECT sagsuuid, arg_max(is_noise, review_id) AS is_noise FROM case_reviews GROUP BY sagsuuid
)
SELECT
    listed.rule_id,
    count(*) FILTER (by_text AND is_noise) AS noise_cases,
    count(*) FILTER (by_text AND NOT is_noise) AS real_cases,
    count(*) FILTER (by_text AND is_noise IS NULL) AS unreviewed_cases,
    avg(is_noise::INTEGER) FILTER (by_text) AS noise_share,
    count(*) FILTER (by_null AND is_noise) AS null_noise_cases,
    count(*) FILTER (by_null AND NOT is_noise) AS null_real_cases,
    count(*) FILTER (alone AND is_noise) AS sole_noise_cases,
    count(*) FILTER (alone AND NOT is_noise) AS sole_real_cases
FROM (SELECT rule_id FROM exclusion_rules UNION SELECT NULL) listed
LEFT JOIN (charged LEFT JOIN labels USING (sagsuuid)) ON listed.rule_id IS NOT DISTINCT FROM charged.rule_id
GROUP BY listed.rule_id
