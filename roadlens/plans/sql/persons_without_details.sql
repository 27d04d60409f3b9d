SELECT * EXCLUDE (prsn_age, prsn_gndr_id, prsn_ethnicity_id, drvr_zip) FROM primary_person
