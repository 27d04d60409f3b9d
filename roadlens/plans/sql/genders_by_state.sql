SELECT drvr_lic_state_id,
    nullif(count(*) FILTER (prsn_gndr_id = 'MALE'), 0) AS MALE,
    nullif(count(*) FILTER (prsn_gndr_id = 'FEMALE'), 0) AS FEMALE
FROM primary_person
GROUP BY 1
