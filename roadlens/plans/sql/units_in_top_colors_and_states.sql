SELECT crash_id, unit_nbr, veh_make_id, veh_color_id, veh_lic_state_id
FROM unit
WHERE veh_color_id IN (
    SELECT veh_color_id FROM unit GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS LAST LIMIT 10
) AND veh_lic_state_id IN (
    SELECT veh_lic_state_id FROM unit GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS LAST LIMIT 25
)
