WITH people AS (
    SELECT *,
        try_cast(regexp_extract(death_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT) AS dead
    FROM primary_person
)
SELECT count(*) AS NO_OF_MALE_KILLED FROM people WHERE prsn_gndr_id = 'MALE' AND dead > 2
