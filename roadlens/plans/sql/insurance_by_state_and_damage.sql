WITH rated AS (
    SELECT *,
        greatest(
            try_cast(regexp_extract(veh_dmag_scl_1_id, '[0-9]+') AS INT),
            try_cast(regexp_extract(veh_dmag_scl_2_id, '[0-9]+') AS INT)
        ) AS level
    FROM unit
)
SELECT veh_lic_state_id, level AS damage_level, count(*) AS unit_count,
    count(*) FILTER (fin_resp_type_id LIKE '%INSURANCE%') AS insured_count,
    count(*) FILTER (coalesce(fin_resp_type_id, '') NOT LIKE '%INSURANCE%' AND veh_hnr_fl = 'Y')
        AS uninsured_hit_and_run,
    insured_count / unit_count AS insured_share
FROM rated
GROUP BY 1, 2
