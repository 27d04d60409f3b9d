SELECT crash_id, unit_nbr, veh_make_id, veh_dmag_scl_1_id, tot_injry_cnt, death_cnt, received_ts
FROM unit
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY crash_id, unit_nbr
    ORDER BY received_ts DESC NULLS LAST, death_cnt DESC NULLS LAST, tot_injry_cnt DESC NULLS LAST,
        veh_dmag_scl_1_id DESC NULLS LAST, veh_make_id DESC NULLS LAST
) = 1
