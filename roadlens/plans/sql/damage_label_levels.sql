SELECT label, count(*) AS uses, try_cast(regexp_extract(label, '[0-9]+') AS INT) AS level
FROM (SELECT veh_dmag_scl_1_id AS label FROM unit UNION ALL SELECT veh_dmag_scl_2_id FROM unit)
GROUP BY 1
