SELECT crash_id, count(*) AS person_count, count(*) FILTER (prsn_gndr_id = 'MALE') AS male
FROM primary_person
WHERE crash_id IS NOT NULL
GROUP BY 1
HAVING count(*) FILTER (prsn_gndr_id = 'FEMALE') = 0
