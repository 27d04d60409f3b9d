WITH rated AS (
    SELECT *,
        greatest(
            try_cast(regexp_extract(veh_dmag_scl_1_id, '[0-9]+') AS INT),
            try_cast(regexp_extract(veh_dmag_scl_2_id, '[0-9]+') AS INT)
        ) AS level
    FROM unit
)
SELECT count(DISTINCT crash_id) AS crash_count
FROM rated JOIN damages USING (crash_id)
WHERE damaged_property = 'NONE' AND fin_resp_type_id LIKE '%INSURANCE%' AND level > 4
