WITH rated AS (
    SELECT *,
        greatest(
            try_cast(regexp_extract(veh_dmag_scl_1_id, '[0-9]+') AS INT),
            try_cast(regexp_extract(veh_dmag_scl_2_id, '[0-9]+') AS INT)
        ) AS level
    FROM unit
)
SELECT prsn_airbag_id, prsn_rest_id,
    EXISTS (
        SELECT 1 FROM rated u
        WHERE u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr AND level > 4
    ) AS severe_damage,
    count(*) AS person_count, count(*) FILTER (prsn_injry_sev_id = 'KILLED') AS killed_count,
    killed_count / person_count AS death_rate
FROM primary_person p
GROUP BY 1, 2, 3
