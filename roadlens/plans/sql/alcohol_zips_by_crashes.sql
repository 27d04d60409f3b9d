SELECT drvr_zip, count(DISTINCT crash_id) AS crash_count
FROM unit JOIN primary_person USING (crash_id)
WHERE prsn_alc_rslt_id = 'Positive' AND drvr_zip IS NOT NULL
    AND (
        veh_body_styl_id LIKE 'POLICE CAR%'
        OR veh_body_styl_id
            IN ('PASSENGER CAR, 2-DOOR', 'PASSENGER CAR, 4-DOOR', 'SPORT UTILITY VEHICLE')
    )
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 5
