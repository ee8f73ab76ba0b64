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
open_ended AS (
    SELECT sagsuuid FROM case_tasks WHERE afsluttetdato IS NULL AND fristdato IS NULL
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
FROM building_cases c JOIN case_details d USING (sagsuuid)
WHERE sagsuuid IN (FROM eligible EXCEPT FROM open_ended)
