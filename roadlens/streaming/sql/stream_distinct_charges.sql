SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, charge, citation_nbr FROM charges
