SELECT crash_id, unit_nbr, prsn_nbr, death_cnt, prsn_injry_sev_id
FROM primary_person
WHERE prsn_gndr_id = 'MALE'
    AND try_cast(regexp_extract(death_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT) > 2
