WITH vehicles AS (
    SELECT crash_id, unit_nbr, veh_body_styl_id AS style
    FROM unit
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY crash_id, unit_nbr ORDER BY received_ts DESC NULLS LAST, style NULLS LAST
    ) = 1
), in_twos AS (
    SELECT * FROM vehicles QUALIFY count(*) OVER (PARTITION BY crash_id) = 2
), deaths AS (
    SELECT DISTINCT crash_id, unit_nbr, true AS fatal
    FROM primary_person
    WHERE prsn_injry_sev_id = 'KILLED'
)
SELECT own.style AS own_style, other.style AS other_style, count(*) AS vehicle_count,
    count(fatal) AS fatal_count, count(fatal) / count(*) AS fatal_rate
FROM in_twos own
LEFT JOIN deaths USING (crash_id, unit_nbr)
JOIN in_twos other ON other.crash_id = own.crash_id AND other.unit_nbr <> own.unit_nbr
GROUP BY 1, 2
