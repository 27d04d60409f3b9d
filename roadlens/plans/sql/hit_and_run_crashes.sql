SELECT DISTINCT crash_id FROM unit WHERE veh_hnr_fl = 'Y' AND crash_id IS NOT NULL
