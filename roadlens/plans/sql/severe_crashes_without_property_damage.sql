WITH rated AS (
    SELECT *,
        greatest(
            try_cast(regexp_extract(veh_dmag_scl_1_id, '[0-9]+') AS INT),
            try_cast(regexp_extract(veh_dmag_scl_2_id, '[0-9]+') AS INT)
        ) AS level
    FROM unit
)
SELECT crash_id, max(level) AS max_level
FROM rated ANTI JOIN (SELECT * FROM damages WHERE damaged_property <> 'NONE') USING (crash_id)
WHERE crash_id IS NOT NULL AND fin_resp_type_id LIKE '%INSURANCE%' AND level > 4
GROUP BY 1
