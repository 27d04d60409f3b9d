SELECT crash_id, veh_make_id, count(DISTINCT u.n) AS unit_rows, count(DISTINCT p.n) AS death_rows,
    count(*) AS pairs
FROM (SELECT *, row_number() OVER () AS n FROM unit) u
JOIN (SELECT *, row_number() OVER () AS n FROM primary_person) p USING (crash_id)
WHERE prsn_injry_sev_id = 'KILLED' AND prsn_airbag_id = 'NOT DEPLOYED' AND veh_make_id <> 'NA'
GROUP BY 1, 2
