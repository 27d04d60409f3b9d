WITH counted AS (
    SELECT *,
        try_cast(regexp_extract(tot_injry_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT)
            AS injured,
        try_cast(regexp_extract(death_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT) AS dead
    FROM unit
)
SELECT ['make_style', 'make', 'style', 'all'][grouping(veh_make_id, veh_body_styl_id) + 1] AS grain,
    veh_make_id, veh_body_styl_id, count(*) AS unit_count, count(DISTINCT crash_id) AS crash_count,
    sum(coalesce(injured, 0))::BIGINT AS injuries, sum(coalesce(dead, 0))::BIGINT AS deaths
FROM counted
GROUP BY CUBE (veh_make_id, veh_body_styl_id)
HAVING count(*) > 0
