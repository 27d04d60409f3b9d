SELECT veh_body_styl_id, veh_make_id, count(*) AS unit_count
FROM unit
WHERE veh_make_id <> 'NA'
GROUP BY 1, 2
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY veh_body_styl_id)
