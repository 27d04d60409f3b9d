-- Each table gets one row that is not counted, so that an empty table still has its columns.
WITH cells AS (
    FROM (
        SELECT 'unit' AS table_name,
            COLUMNS(lambda c: c NOT IN ('crash_ts', 'received_ts'))
        FROM (SELECT true AS stored, * FROM unit UNION ALL BY NAME SELECT false AS stored)
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, stored))))
    UNION ALL
    FROM (
        SELECT 'primary_person' AS table_name,
            COLUMNS(lambda c: c NOT IN ('crash_ts', 'received_ts'))
        FROM (SELECT true AS stored, * FROM primary_person UNION ALL BY NAME SELECT false AS stored)
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, stored))))
    UNION ALL
    FROM (
        SELECT 'charges' AS table_name,
            COLUMNS(lambda c: c NOT IN ('crash_ts', 'received_ts'))
        FROM (SELECT true AS stored, * FROM charges UNION ALL BY NAME SELECT false AS stored)
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, stored))))
    UNION ALL
    FROM (
        SELECT 'damages' AS table_name,
            COLUMNS(lambda c: c NOT IN ('crash_ts', 'received_ts'))
        FROM (SELECT true AS stored, * FROM damages UNION ALL BY NAME SELECT false AS stored)
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, stored))))
    UNION ALL
    FROM (
        SELECT 'endorsements' AS table_name,
            COLUMNS(lambda c: c NOT IN ('crash_ts', 'received_ts'))
        FROM (SELECT true AS stored, * FROM endorsements UNION ALL BY NAME SELECT false AS stored)
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, stored))))
    UNION ALL
    FROM (
        SELECT 'restrictions' AS table_name,
            COLUMNS(lambda c: c NOT IN ('crash_ts', 'received_ts'))
        FROM (SELECT true AS stored, * FROM restrictions UNION ALL BY NAME SELECT false AS stored)
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, stored))))
)
SELECT table_name, column_name, count(*) FILTER (stored) AS row_count,
    count(*) FILTER (stored AND value IS NULL) AS null_count,
    count(*) FILTER (value IN ('NA', 'UNKNOWN', 'INVALID VALUE')) AS placeholder_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM cells
GROUP BY 1, 2
