SELECT veh_make_id AS VEH_MAKE_ID
FROM unit JOIN primary_person USING (crash_id)
WHERE prsn_injry_sev_id = 'KILLED' AND prsn_airbag_id = 'NOT DEPLOYED' AND veh_make_id <> 'NA'
GROUP BY 1
ORDER BY count(*) DESC, 1
LIMIT 5
