SELECT veh_body_styl_id, prsn_ethnicity_id, count(*) AS person_count,
    dense_rank() OVER (PARTITION BY veh_body_styl_id ORDER BY count(*) DESC)::INT AS style_rank
FROM primary_person
JOIN (SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id FROM unit) USING (crash_id, unit_nbr)
GROUP BY 1, 2
