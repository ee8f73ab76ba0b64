WITH split AS (
    SELECT
        line_id,
        line_text,
        regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^;"]*);){6}') AS is_well_formed,
        [
            nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;"]*);', 1)
        ] AS fields
    FROM case_export_lines
),
judged AS (
    SELECT
        line_id,
        CASE
            WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
            WHEN NOT is_well_formed THEN 'malformed'
            WHEN fields[1] = 'sagsuuid' THEN 'header'
            WHEN regexp_full_match(fields[1], '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}') THEN 'loaded'
            ELSE 'bad_key'
        END AS outcome,
        CASE WHEN outcome = 'loaded' THEN fields END AS loaded,
        trim(loaded[3], ' ') AS raw_date
    FROM split
)
SELECT
    line_id,
    outcome,
    lower(loaded[1]) AS sagsuuid,
    loaded[2] AS sagsnummer,
    CASE WHEN regexp_full_match(raw_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND raw_date NOT LIKE '0000%' THEN try_cast(raw_date[1:10] AS DATE)
    END AS sagsdato,
    loaded[4] AS titel,
    loaded[5] AS sagsbehandler_brugernavn,
    loaded[6] AS tilstand
FROM judged
