WITH counted AS (
    SELECT *,
        try_cast(regexp_extract(tot_injry_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT)
            AS injured,
        try_cast(regexp_extract(death_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT) AS dead
    FROM unit
), used AS (
    SELECT *, date_trunc('month', received_ts)::DATE AS arrival
    FROM counted
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND received_ts IS NOT NULL
), month_ends AS (
    SELECT received_month, veh_make_id, injured, dead
    FROM used
    JOIN (SELECT DISTINCT arrival AS received_month FROM used) ON arrival <= received_month
    QUALIFY row_number() OVER (
        PARTITION BY received_month, crash_id, unit_nbr ORDER BY
        received_ts DESC NULLS LAST, death_cnt DESC NULLS LAST, tot_injry_cnt DESC NULLS LAST,
        veh_dmag_scl_1_id DESC NULLS LAST, veh_make_id DESC NULLS LAST
    ) = 1
)
SELECT received_month, veh_make_id, count(*) AS unit_count,
    sum(coalesce(injured + dead, 0))::BIGINT AS casualties
FROM month_ends
WHERE veh_make_id <> 'NA'
GROUP BY 1, 2
