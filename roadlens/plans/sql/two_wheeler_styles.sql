SELECT upper(replace(veh_body_styl_id, 'ß', 'SS')) AS body_style, count(*) AS unit_count
FROM unit
WHERE body_style LIKE '%MOTORCYCLE%'
GROUP BY 1
