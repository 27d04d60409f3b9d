SELECT drvr_zip, count(*) AS positive_tests
FROM primary_person
WHERE prsn_alc_rslt_id = 'Positive' AND drvr_zip IS NOT NULL
GROUP BY 1
