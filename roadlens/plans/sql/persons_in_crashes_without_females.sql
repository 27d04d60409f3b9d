SELECT crash_id, unit_nbr, prsn_nbr, prsn_gndr_id, drvr_lic_state_id
FROM primary_person p
WHERE crash_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM primary_person f WHERE f.crash_id = p.crash_id AND f.prsn_gndr_id = 'FEMALE'
)
