WITH numbers AS (
    SELECT veh_make_id,
        [
            try_cast(
                regexp_extract(text, '^ *([+-]?[0-9]{1,9}([.][0-9]*)?) *$', 1) AS DECIMAL(36, 18)
            )
            FOR text IN [tot_injry_cnt, death_cnt]
        ] AS counts
    FROM unit
    WHERE veh_make_id <> 'NA'
)
SELECT veh_make_id, trunc(sum(counts[1] + counts[2]))::BIGINT AS total
FROM numbers
GROUP BY 1
