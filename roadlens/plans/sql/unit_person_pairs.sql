SELECT crash_id, u.unit_nbr, veh_make_id, veh_body_styl_id,
    p.unit_nbr AS person_unit_nbr, prsn_nbr, prsn_ethnicity_id, prsn_injry_sev_id,
    coalesce(u.unit_nbr = p.unit_nbr, false) AS own_vehicle
FROM unit u JOIN primary_person p USING (crash_id)
