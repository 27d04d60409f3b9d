SELECT prsn_alc_rslt_id, count(*) AS person_count, count(drvr_zip) AS with_zip
FROM primary_person
GROUP BY 1
