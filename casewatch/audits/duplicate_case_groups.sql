WITH RECURSIVE marks AS (
    SELECT sagsuuid, [lower(trim(sagsnummer, ' '))] AS mark
    FROM building_cases
    WHERE sagsuuid IS NOT NULL AND trim(sagsnummer, ' ') <> ''
    UNION
    SELECT sagsuuid, [lower(trim(titel, ' ')), lower(trim(sagsadresse, ' '))]
    FROM building_cases JOIN case_details USING (sagsuuid)
    WHERE trim(titel, ' ') <> '' AND lower(trim(sagsadresse, ' ')) NOT IN ('', 'ukendt adresse')
),
spokes AS (
    SELECT sagsuuid AS one, min(sagsuuid) OVER (PARTITION BY mark) AS other FROM marks QUALIFY one <> other
),
links AS (
    SELECT one, other FROM spokes UNION SELECT other, one FROM spokes
),
reached AS (
    SELECT other AS sagsuuid, other AS origin FROM spokes
    UNION
    SELECT links.other, reached.origin FROM reached JOIN links ON links.one = reached.sagsuuid
)
SELECT sagsuuid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY sagsuuid
