WITH measured AS (
    SELECT
        [
            max(length(trim(sagsnummer, ' '))),
            max(length(strftime(sagsdato, '%d-%m-%Y'))),
            max(length(strftime(afgoerelsedato, '%d-%m-%Y'))),
            max(length(strftime(afslutningsdato, '%d-%m-%Y'))),
            max(length(trim(sagsadresse, ' '))),
            max(length(trim(titel, ' '))),
            max(length(trim(sagsart, ' '))),
            max(length(trim(sagsbehandler_brugernavn, ' '))),
            max(length(trim(tilstand, ' ')))
        ] AS longest,
        count(*) AS row_count,
        [
            'Sagsnummer', 'Sagsdato', 'Afgørelsesdato', 'Afslutningsdato', 'Sagsadresse',
            'Sagsoverskrift', 'Sagsart', 'Sagsbehandler', 'Tilstand'
        ] AS headers
    FROM building_cases JOIN case_details USING (sagsuuid)
)
SELECT
    place::INTEGER AS column_no,
    headers[place] AS header,
    (2 + greatest(length(headers[place]), coalesce(longest[place], 0)))::INTEGER AS width,
    row_count
FROM (SELECT *, unnest(range(1, 10)) AS place FROM measured)
