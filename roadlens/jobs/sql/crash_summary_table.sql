WITH counted AS (
    SELECT *,
        try_cast(regexp_extract(tot_injry_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT)
            AS injured,
        try_cast(regexp_extract(death_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT) AS dead
    FROM unit
), u AS (
    SELECT crash_id, count(*) AS n, min(crash_ts) AS ts, bool_or(veh_hnr_fl = 'Y') AS fled,
        sum(coalesce(injured, 0) + coalesce(dead, 0)) AS toll
    FROM counted GROUP BY 1
), p AS (
    SELECT crash_id, count(*) AS n, min(crash_ts) AS ts,
        bool_or(prsn_alc_rslt_id = 'Positive') AS drink, bool_or(prsn_gndr_id = 'FEMALE') AS female
    FROM primary_person GROUP BY 1
), c AS (
    SELECT crash_id, count(*) AS n, bool_or(charge LIKE '%SPEED%') AS speed FROM charges GROUP BY 1
), d AS (
    SELECT crash_id, count(*) AS n, bool_or(damaged_property <> 'NONE') AS harm
    FROM damages GROUP BY 1
)
SELECT crash_id, least(u.ts, p.ts) AS crash_ts,
    coalesce(u.n, 0) AS unit_rows, coalesce(p.n, 0) AS person_rows,
    coalesce(c.n, 0) AS charge_rows, coalesce(d.n, 0) AS damage_rows,
    coalesce(toll, 0)::BIGINT AS casualties,
    fled IS TRUE AS hit_and_run, drink IS TRUE AS alcohol, female IS TRUE AS female_involved,
    speed IS TRUE AS speeding, harm IS TRUE AS property_damaged
FROM u FULL JOIN p USING (crash_id) FULL JOIN c USING (crash_id) FULL JOIN d USING (crash_id)
WHERE crash_id IS NOT NULL
