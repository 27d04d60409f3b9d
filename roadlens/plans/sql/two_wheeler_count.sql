SELECT count(*) AS NO_OF_TWO_WHEELERS_BOOKED_FOR_CRASHES
FROM unit
WHERE upper(veh_body_styl_id) LIKE '%MOTORCYCLE%'
