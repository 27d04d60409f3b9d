SELECT veh_make_id, count(DISTINCT (crash_id, unit_nbr)) AS car_count
FROM unit JOIN primary_person USING (crash_id, unit_nbr)
WHERE prsn_type_id = 'DRIVER' AND prsn_injry_sev_id = 'KILLED' AND prsn_airbag_id = 'NOT DEPLOYED'
    AND veh_make_id <> 'NA' AND (
        veh_body_styl_id LIKE 'POLICE CAR%'
        OR veh_body_styl_id
            IN ('PASSENGER CAR, 2-DOOR', 'PASSENGER CAR, 4-DOOR', 'SPORT UTILITY VEHICLE')
    )
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 5
