SELECT crash_id, unit_nbr, prsn_nbr, drvr_zip
FROM primary_person
WHERE prsn_alc_rslt_id = 'Positive' AND drvr_zip IS NOT NULL
