SELECT count(*) AS unit_rows, count(DISTINCT crash_id) AS crashes FROM unit WHERE veh_hnr_fl = 'Y'
