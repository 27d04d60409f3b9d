SELECT veh_color_id, count(*) AS pairs
FROM unit JOIN primary_person USING (crash_id)
WHERE drvr_lic_type_id = 'DRIVER LICENSE'
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10
