SELECT count(DISTINCT crash_id) AS NO_OF_VEHICLES
FROM unit JOIN primary_person USING (crash_id)
WHERE veh_hnr_fl = 'Y' AND drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
