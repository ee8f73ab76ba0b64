WITH moments AS (
    SELECT
        sagsuuid, changed_at, is_deleted,
        lower(trim(tilstand, ' ')) AS state,
        lower(trim(sagsbehandler_brugernavn, ' ')) AS sagsbehandler
    FROM case_changes
    QUALIFY row_number() OVER (PARTITION BY sagsuuid, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT *
    FROM moments
    WINDOW in_time AS (PARTITION BY sagsuuid ORDER BY changed_at)
    QUALIFY is_deleted
        OR lag(is_deleted, 1, true) OVER in_time
        OR state IS DISTINCT FROM lag(state) OVER in_time
        OR sagsbehandler IS DISTINCT FROM lag(sagsbehandler) OVER in_time
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY sagsuuid ORDER BY changed_at) AS valid_to FROM turns
)
SELECT
    sagsuuid,
    row_number() OVER (PARTITION BY sagsuuid ORDER BY changed_at)::INTEGER AS version_no,
    state AS tilstand,
    sagsbehandler,
    changed_at AS valid_from,
    valid_to
FROM periods
WHERE NOT is_deleted
