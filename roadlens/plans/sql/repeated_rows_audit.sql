WITH figures (table_name, row_count, distinct_rows, versions, conflicting_keys) AS (
    SELECT 'unit', (SELECT count(*) FROM unit),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM unit)),
        (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (received_ts) FROM unit)),
        (
            SELECT count(crash_id || unit_nbr) FROM (
                SELECT crash_id, unit_nbr
                FROM (SELECT DISTINCT * EXCLUDE (received_ts) FROM unit)
                GROUP BY ALL HAVING count(*) > 1
            )
        )
    UNION ALL
    SELECT 'primary_person', (SELECT count(*) FROM primary_person),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM primary_person)),
        (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (received_ts) FROM primary_person)),
        (
            SELECT count(crash_id || unit_nbr || prsn_nbr) FROM (
                SELECT crash_id, unit_nbr, prsn_nbr
                FROM (SELECT DISTINCT * EXCLUDE (received_ts) FROM primary_person)
                GROUP BY ALL HAVING count(*) > 1
            )
        )
    UNION ALL
    SELECT 'charges', (SELECT count(*) FROM charges),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM charges)),
        (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (received_ts) FROM charges)),
        NULL
    UNION ALL
    SELECT 'damages', (SELECT count(*) FROM damages),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM damages)),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM damages)),
        NULL
    UNION ALL
    SELECT 'endorsements', (SELECT count(*) FROM endorsements),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM endorsements)),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM endorsements)),
        NULL
    UNION ALL
    SELECT 'restrictions', (SELECT count(*) FROM restrictions),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM restrictions)),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM restrictions)),
        NULL
)
SELECT table_name, row_count, row_count - distinct_rows AS exact_copies,
    distinct_rows - versions AS resent_copies, conflicting_keys
FROM figures
