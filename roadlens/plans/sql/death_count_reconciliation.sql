WITH reports AS (
    SELECT crash_id, death_cnt, true AS of_unit, NULL AS injury FROM unit
    UNION ALL SELECT crash_id, death_cnt, false, prsn_injry_sev_id FROM primary_person
), counted AS (
    SELECT *,
        try_cast(regexp_extract(death_cnt, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT) AS dead
    FROM reports
)
SELECT crash_id,
    coalesce(sum(dead) FILTER (of_unit), 0)::BIGINT AS unit_deaths,
    coalesce(sum(dead) FILTER (NOT of_unit), 0)::BIGINT AS person_deaths,
    count(*) FILTER (injury = 'KILLED') AS killed_rows
FROM counted
WHERE crash_id IS NOT NULL
GROUP BY 1
HAVING unit_deaths <> person_deaths OR person_deaths <> killed_rows
