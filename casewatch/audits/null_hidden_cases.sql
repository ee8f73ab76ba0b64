WITH time_only AS (
    SELECT sagsuuid
    FROM case_tasks
    WHERE sagsuuid IS NOT NULL AND lower(rtrim(status, ' ')) IN ('igang', 'i gang')
    GROUP BY sagsuuid
    HAVING bool_and(coalesce(lower(titel) LIKE '%tidsreg%', false))
)
SELECT
    sagsuuid,
    bool_or(sagsnummer IS NULL) AS no_number,
    bool_or(titel IS NULL) AS no_title,
    bool_or(sagsbehandler_brugernavn IS NULL) AS no_caseworker,
    bool_or(tilstand IS NULL) AS no_state
FROM building_cases SEMI JOIN time_only USING (sagsuuid)
WHERE (tilstand IS NULL OR lower(rtrim(tilstand, ' ')) <> 'afsluttet')
    AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
GROUP BY sagsuuid
HAVING no_number OR no_title OR no_caseworker OR no_state
