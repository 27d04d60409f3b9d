WITH ids (table_name, crash_id) AS (
    SELECT 'primary_person', crash_id FROM primary_person
    UNION ALL SELECT 'charges', crash_id FROM charges
    UNION ALL SELECT 'damages', crash_id FROM damages
    UNION ALL SELECT 'endorsements', crash_id FROM endorsements
    UNION ALL SELECT 'restrictions', crash_id FROM restrictions
), others AS (
    SELECT table_name, crash_id, count(*) AS row_count FROM ids GROUP BY 1, 2
), units AS (
    SELECT crash_id AS unit_crash_id, count(*) AS unit_rows FROM unit GROUP BY 1
)
SELECT table_name, crash_id, unit_crash_id, row_count, unit_rows,
    row_count * unit_rows AS lost_pairs,
    NOT EXISTS (FROM unit WHERE unit.crash_id = others.crash_id) AS orphaned
FROM others
JOIN units ON nullif(trim(crash_id, ' ' || chr(9) || chr(160)), '')
    = trim(unit_crash_id, ' ' || chr(9) || chr(160))
WHERE crash_id <> unit_crash_id
