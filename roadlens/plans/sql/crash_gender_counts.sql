SELECT crash_id,
    count(*) FILTER (prsn_gndr_id = 'MALE') AS male,
    count(*) FILTER (prsn_gndr_id = 'FEMALE') AS female
FROM primary_person
GROUP BY 1
