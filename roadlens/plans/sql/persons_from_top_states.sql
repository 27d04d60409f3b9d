SELECT crash_id, unit_nbr, prsn_nbr, drvr_lic_state_id
FROM primary_person
WHERE drvr_lic_state_id IN (
    SELECT drvr_lic_state_id FROM primary_person
    GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS LAST LIMIT 25
)
