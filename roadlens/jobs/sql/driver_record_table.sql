WITH drivers AS (
    SELECT crash_id, unit_nbr, prsn_nbr, bool_or(prsn_injry_sev_id = 'KILLED') IS TRUE AS killed
    FROM primary_person
    WHERE prsn_type_id = 'DRIVER' AND (crash_id || unit_nbr || prsn_nbr) IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *,
    (
        SELECT count(DISTINCT charge) FROM charges
        WHERE crash_id = d.crash_id AND unit_nbr = d.unit_nbr AND prsn_nbr = d.prsn_nbr
    ) AS charge_count,
    (
        SELECT string_agg(DISTINCT veh_make_id, '|' ORDER BY veh_make_id)
        FROM unit
        WHERE crash_id = d.crash_id AND unit_nbr = d.unit_nbr
            AND veh_make_id NOT IN ('NA', 'NONE')
    ) AS make_list,
    (
        SELECT string_agg(DISTINCT drvr_lic_endors_id, '|' ORDER BY drvr_lic_endors_id)
        FROM endorsements
        WHERE crash_id = d.crash_id AND unit_nbr = d.unit_nbr
            AND drvr_lic_endors_id NOT IN ('NA', 'NONE')
    ) AS endorsement_list,
    (
        SELECT string_agg(DISTINCT drvr_lic_restric_id, '|' ORDER BY drvr_lic_restric_id)
        FROM restrictions
        WHERE crash_id = d.crash_id AND unit_nbr = d.unit_nbr
            AND drvr_lic_restric_id NOT IN ('NA', 'NONE')
    ) AS restriction_list
FROM drivers d
