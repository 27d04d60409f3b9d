SELECT crash_id, unit_nbr, veh_make_id, tot_injry_cnt, death_cnt FROM unit WHERE veh_make_id <> 'NA'
