WITH counted AS (
    SELECT *,
        try_cast(regexp_extract(tot_injry_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT)
            AS injured,
        try_cast(regexp_extract(death_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT) AS dead
    FROM unit
)
SELECT veh_make_id, count(*) AS unit_count,
    sum(coalesce(injured, 0))::BIGINT AS injuries,
    sum(coalesce(dead, 0))::BIGINT AS deaths,
    injuries + deaths AS casualties,
    row_number() OVER (ORDER BY casualties DESC, veh_make_id)::INT AS position
FROM counted
WHERE veh_make_id <> 'NA'
GROUP BY 1
