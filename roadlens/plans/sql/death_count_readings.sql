SELECT death_cnt, count(*) AS person_count,
    try_cast(regexp_extract(death_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT) AS deaths
FROM primary_person
GROUP BY 1
