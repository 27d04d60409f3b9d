SELECT drvr_lic_state_id,
    count(*) FILTER (prsn_alc_rslt_id = 'Positive') AS Positive,
    count(*) FILTER (prsn_alc_rslt_id = 'Negative') AS Negative
FROM primary_person
GROUP BY 1
