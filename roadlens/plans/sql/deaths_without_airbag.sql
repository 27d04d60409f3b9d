SELECT crash_id, unit_nbr, prsn_nbr, prsn_type_id, prsn_rest_id
FROM primary_person
WHERE prsn_injry_sev_id = 'KILLED' AND prsn_airbag_id = 'NOT DEPLOYED'
