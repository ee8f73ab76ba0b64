WITH merged_cases AS (
    SELECT *, NULL::BIGINT AS change_id FROM building_cases ANTI JOIN case_changes USING (sagsuuid)
    UNION ALL
    SELECT sagsuuid, sagsnummer, sagsdato, titel, sagsbehandler_brugernavn, tilstand, change_id
    FROM case_changes
    QUALIFY row_number() OVER (PARTITION BY sagsuuid ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
)
SELECT * FROM merged_cases
