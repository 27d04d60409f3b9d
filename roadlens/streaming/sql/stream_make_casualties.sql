WITH counted AS (
    SELECT *,
        try_cast(regexp_extract(tot_injry_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT)
            AS injured,
        try_cast(regexp_extract(death_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT) AS dead
    FROM unit
)
SELECT veh_make_id, count(*) AS unit_count, sum(injured + dead)::BIGINT AS casualties
FROM counted
WHERE veh_make_id <> 'NA'
GROUP BY 1
