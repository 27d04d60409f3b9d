SELECT drvr_lic_state_id AS DRVR_LIC_STATE_ID, count(*) AS accident_count
FROM primary_person p
WHERE crash_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM primary_person f WHERE f.crash_id = p.crash_id AND f.prsn_gndr_id = 'FEMALE'
)
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 1
