SELECT
    line_id,
    nullif(trim(string_split(line_text, ';')[3], ' '), '') AS raw_date,
    CASE WHEN regexp_full_match(raw_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND raw_date NOT LIKE '0000%' THEN try_cast(raw_date[1:10] AS DATE)
    END AS sagsdato,
    strftime(sagsdato, '%d-%m-%Y') AS shown,
    raw_date IS NOT NULL AND sagsdato IS NULL AS coerced
FROM case_export_lines
