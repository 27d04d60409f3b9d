SELECT count(DISTINCT (crash_id, unit_nbr)) AS two_wheelers,
    count(DISTINCT (crash_id, unit_nbr)) FILTER (charge IS NOT NULL) AS booked,
    count(DISTINCT (crash_id, unit_nbr)) FILTER (upper(charge) LIKE '%SPEED%') AS booked_for_speed
FROM unit LEFT JOIN charges USING (crash_id, unit_nbr)
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND upper(veh_body_styl_id) LIKE '%MOTORCYCLE%'
