SELECT
    nullif(trim(sagsnummer, ' '), '') AS sagsnummer,
    strftime(sagsdato, '%d-%m-%Y') AS sagsdato,
    strftime(afgoerelsedato, '%d-%m-%Y') AS afgoerelsesdato,
    strftime(afslutningsdato, '%d-%m-%Y') AS afslutningsdato,
    nullif(trim(sagsadresse, ' '), '') AS sagsadresse,
    nullif(trim(titel, ' '), '') AS sagsoverskrift,
    nullif(trim(sagsart, ' '), '') AS sagsart,
    nullif(trim(sagsbehandler_brugernavn, ' '), '') AS sagsbehandler,
    nullif(trim(tilstand, ' '), '') AS tilstand
FROM (SELECT * FROM building_cases WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet')
JOIN case_details USING (sagsuuid)
