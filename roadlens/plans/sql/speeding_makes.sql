WITH states AS (
    SELECT drvr_lic_state_id FROM primary_person
    GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS LAST LIMIT 25
), colors AS (
    SELECT veh_color_id FROM unit JOIN primary_person USING (crash_id)
    WHERE drvr_lic_type_id = 'DRIVER LICENSE'
    GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS LAST LIMIT 10
)
SELECT veh_make_id AS VEH_MAKE_ID, count(*) AS count
FROM charges
JOIN primary_person USING (crash_id)
JOIN unit USING (crash_id)
JOIN states USING (drvr_lic_state_id)
JOIN colors USING (veh_color_id)
WHERE charge LIKE '%SPEED%' AND drvr_lic_type_id = 'DRIVER LICENSE'
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 5
