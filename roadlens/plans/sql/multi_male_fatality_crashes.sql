WITH people AS (
    SELECT *,
        try_cast(regexp_extract(death_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT) AS dead
    FROM primary_person
)
SELECT crash_id, sum(dead)::BIGINT AS male_deaths,
    count(DISTINCT [unit_nbr, prsn_nbr]) FILTER (prsn_injry_sev_id = 'KILLED') AS males_killed
FROM people
WHERE crash_id IS NOT NULL AND prsn_gndr_id = 'MALE'
GROUP BY 1
HAVING sum(dead) > 2
