SELECT veh_body_styl_id, prsn_ethnicity_id, count(*) AS pairs
FROM unit JOIN primary_person USING (crash_id)
GROUP BY 1, 2
