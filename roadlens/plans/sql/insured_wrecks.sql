SELECT crash_id, unit_nbr, fin_resp_type_id, veh_dmag_scl_1_id, veh_dmag_scl_2_id,
    greatest(
        try_cast(regexp_extract(veh_dmag_scl_1_id, '[0-9]+') AS INT),
        try_cast(regexp_extract(veh_dmag_scl_2_id, '[0-9]+') AS INT)
    ) AS damage_level
FROM unit
WHERE fin_resp_type_id LIKE '%INSURANCE%' AND damage_level > 4
