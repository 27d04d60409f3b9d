WITH audited AS (
    SELECT 'primary_person' AS table_name, crash_id, unit_nbr FROM primary_person
    UNION ALL SELECT 'charges', crash_id, unit_nbr FROM charges
    UNION ALL SELECT 'damages', crash_id, NULL FROM damages
    UNION ALL SELECT 'endorsements', crash_id, unit_nbr FROM endorsements
    UNION ALL SELECT 'restrictions', crash_id, unit_nbr FROM restrictions
)
SELECT table_name,
    CASE
        WHEN a.crash_id IS NULL THEN 'no_crash_id'
        WHEN c.crash_id IS NULL THEN 'unknown_crash'
        WHEN v.crash_id IS NULL AND table_name <> 'damages' THEN 'unknown_unit'
        ELSE 'linked'
    END AS status,
    count(*) AS row_count, count(DISTINCT a.crash_id) AS crash_count
FROM audited a
LEFT JOIN (SELECT DISTINCT crash_id FROM unit) c ON c.crash_id = a.crash_id
LEFT JOIN (SELECT DISTINCT crash_id, unit_nbr FROM unit) v
    ON v.crash_id = a.crash_id AND v.unit_nbr = a.unit_nbr
GROUP BY 1, 2
