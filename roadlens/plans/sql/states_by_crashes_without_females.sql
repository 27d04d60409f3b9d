SELECT drvr_lic_state_id, count(DISTINCT crash_id) AS crash_count,
    row_number() OVER (ORDER BY crash_count DESC, drvr_lic_state_id NULLS LAST)::INT AS position
FROM primary_person p
WHERE crash_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM primary_person f WHERE f.crash_id = p.crash_id AND f.prsn_gndr_id = 'FEMALE'
)
GROUP BY 1
