SELECT prsn_ethnicity_id, prsn_type_id, count(*) AS person_count FROM primary_person GROUP BY 1, 2
