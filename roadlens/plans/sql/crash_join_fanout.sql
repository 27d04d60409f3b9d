SELECT crash_id, charge_rows, person_rows, unit_rows,
    charge_rows * person_rows * unit_rows AS triples,
    triples / sum(triples) OVER () AS share
FROM (SELECT crash_id, count(*) AS charge_rows FROM charges GROUP BY 1)
JOIN (SELECT crash_id, count(*) AS person_rows FROM primary_person GROUP BY 1) USING (crash_id)
JOIN (SELECT crash_id, count(*) AS unit_rows FROM unit GROUP BY 1) USING (crash_id)
ORDER BY triples DESC, crash_id
LIMIT 100
