SELECT
    try_cast(regexp_extract(tot_injry_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS BIGINT)
    + try_cast(regexp_extract(death_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS BIGINT)
        AS casualties,
    count(*) AS unit_count
FROM unit
GROUP BY 1
