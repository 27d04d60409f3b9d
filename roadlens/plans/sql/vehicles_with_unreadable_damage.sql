SELECT crash_id, unit_nbr, veh_dmag_scl_1_id
FROM unit
WHERE veh_dmag_scl_1_id NOT IN ('INVALID VALUE', 'NA', 'NO DAMAGE')
    AND try_cast(regexp_extract(veh_dmag_scl_1_id, '[0-9]+') AS INT) IS NULL
