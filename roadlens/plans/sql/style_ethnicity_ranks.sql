SELECT veh_body_styl_id, prsn_ethnicity_id, count(*) AS pairs,
    dense_rank() OVER (PARTITION BY veh_body_styl_id ORDER BY count(*) DESC)::INT AS style_rank
FROM unit JOIN primary_person USING (crash_id)
GROUP BY 1, 2
