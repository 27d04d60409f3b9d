WITH latest AS (
    SELECT crash_id, unit_nbr,
        CASE WHEN contrib_factr_id NOT IN ('NA', 'UNKNOWN') THEN contrib_factr_id <> 'NONE' END
            AS blamed
    FROM unit
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY crash_id, unit_nbr ORDER BY received_ts DESC NULLS LAST, blamed DESC NULLS LAST
    ) = 1
), vehicles AS (
    FROM latest QUALIFY count(*) OVER (PARTITION BY crash_id) = 2
), people AS (
    SELECT *,
        try_cast(regexp_extract(prsn_age, '^ *([+-]?[0-9]{1,9})([.][0-9]*)? *$', 1) AS INT) AS age
    FROM primary_person
), ages AS (
    SELECT crash_id, unit_nbr, max(age) // 10 * 10 AS age_from
    FROM people
    WHERE prsn_type_id = 'DRIVER' AND age BETWEEN 10 AND 120
    GROUP BY 1, 2
)
SELECT age_from, count(*) FILTER (own.blamed) AS at_fault,
    count(*) FILTER (other.blamed) AS not_at_fault,
    at_fault / nullif(not_at_fault, 0) AS fault_ratio
FROM vehicles own
JOIN ages USING (crash_id, unit_nbr)
JOIN vehicles other ON other.crash_id = own.crash_id AND other.blamed <> own.blamed
GROUP BY 1
