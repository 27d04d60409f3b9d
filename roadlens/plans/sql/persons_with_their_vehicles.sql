SELECT p.crash_id, p.unit_nbr, prsn_nbr, prsn_ethnicity_id,
    u.crash_id AS unit_crash_id, u.unit_nbr AS unit_unit_nbr, veh_body_styl_id
FROM primary_person p
JOIN unit u
    ON nullif(trim(p.crash_id, ' ' || chr(9) || chr(160)), '')
        = trim(u.crash_id, ' ' || chr(9) || chr(160))
    AND nullif(trim(p.unit_nbr, ' ' || chr(9) || chr(160)), '')
        = trim(u.unit_nbr, ' ' || chr(9) || chr(160))
