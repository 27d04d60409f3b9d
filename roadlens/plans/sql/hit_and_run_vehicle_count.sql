WITH fled AS (
    SELECT crash_id, unit_nbr FROM unit WHERE veh_hnr_fl = 'Y'
), licensed AS (
    SELECT * FROM primary_person
    WHERE drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
)
SELECT
    (SELECT count(*) FROM fled SEMI JOIN licensed USING (crash_id)) AS unit_rows,
    (
        SELECT count(DISTINCT (crash_id, unit_nbr))
        FROM fled JOIN licensed USING (crash_id, unit_nbr)
        WHERE prsn_type_id = 'DRIVER'
    ) AS own_driver_vehicles
