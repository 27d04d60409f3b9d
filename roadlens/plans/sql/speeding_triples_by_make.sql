SELECT veh_make_id, count(*) AS triples
FROM charges JOIN primary_person USING (crash_id) JOIN unit USING (crash_id)
WHERE charge LIKE '%SPEED%' AND drvr_lic_type_id = 'DRIVER LICENSE'
GROUP BY 1
