WITH counted AS (
    SELECT *,
        try_cast(regexp_extract(tot_injry_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT)
            AS injured,
        try_cast(regexp_extract(death_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT) AS dead
    FROM unit
)
SELECT crash_id, unit_nbr, upper(replace(veh_body_styl_id, 'ß', 'SS')) AS body_style,
    injured AS injuries, dead AS deaths, injured::BIGINT + dead AS casualties,
    try_cast(regexp_extract(veh_dmag_scl_1_id, '[0-9]+') AS INT) AS level_1,
    try_cast(regexp_extract(veh_dmag_scl_2_id, '[0-9]+') AS INT) AS level_2,
    (tot_injry_cnt IS NOT NULL AND injured IS NULL) OR (death_cnt IS NOT NULL AND dead IS NULL)
        AS unreadable
FROM counted
