WITH entries AS (
    SELECT 'endorsement' AS kind, drvr_lic_endors_id AS label, crash_id, unit_nbr FROM endorsements
    UNION SELECT 'restriction', drvr_lic_restric_id, crash_id, unit_nbr FROM restrictions
)
SELECT kind, label, count(*) AS vehicle_count,
    count(charged) AS charged_count, count(killed) AS driver_killed_count
FROM entries
LEFT JOIN (
    SELECT DISTINCT crash_id, unit_nbr, true AS charged FROM charges WHERE charge IS NOT NULL
) USING (crash_id, unit_nbr)
LEFT JOIN (
    SELECT DISTINCT crash_id, unit_nbr, true AS killed FROM primary_person
    WHERE prsn_type_id = 'DRIVER' AND prsn_injry_sev_id = 'KILLED'
) USING (crash_id, unit_nbr)
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND label IS NOT NULL
GROUP BY 1, 2
