SELECT
    trim(c.sagsnummer, ' ') AS sagsnummer,
    c.sagsdato::DATE AS sagsdato,
    d.afgoerelsedato::DATE AS afgoerelsesdato,
    d.afslutningsdato::DATE AS afslutningsdato,
    trim(d.sagsadresse, ' ') AS sagsadresse,
    trim(c.titel, ' ') AS sagsoverskrift,
    trim(d.sagsart, ' ') AS sagsart,
    trim(c.sagsbehandler_brugernavn, ' ') AS sagsbehandler,
    trim(c.tilstand, ' ') AS tilstand,
    rank() OVER (ORDER BY trim(c.sagsnummer, ' ') NULLS FIRST) AS sort_rank
FROM building_cases c JOIN case_details d USING (sagsuuid)
