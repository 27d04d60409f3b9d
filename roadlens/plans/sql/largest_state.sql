SELECT drvr_lic_state_id, count(*) AS person_count
FROM primary_person
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 1
