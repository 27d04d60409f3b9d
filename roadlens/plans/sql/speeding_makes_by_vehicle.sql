WITH states AS (
    SELECT drvr_lic_state_id FROM primary_person JOIN charges USING (crash_id)
    WHERE drvr_lic_state_id IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 25
), colors AS (
    SELECT veh_color_id FROM unit
    WHERE veh_color_id IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
)
SELECT veh_make_id, count(*) AS unit_count
FROM unit JOIN colors USING (veh_color_id)
WHERE crash_id IN (SELECT crash_id FROM charges WHERE charge LIKE '%SPEED%')
    AND crash_id IN (
        SELECT crash_id FROM primary_person JOIN states USING (drvr_lic_state_id)
        WHERE drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
    )
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 5
