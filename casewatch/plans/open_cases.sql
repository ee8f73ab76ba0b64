SELECT *
FROM building_cases
WHERE lower(rtrim(tilstand, ' ')) <> 'afsluttet'
    AND sagsuuid IN (SELECT sagsuuid FROM case_details WHERE afslutningsdato IS NULL)
