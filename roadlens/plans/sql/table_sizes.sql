SELECT 'unit' AS table_name, count(*) AS row_count FROM unit
UNION ALL SELECT 'primary_person', count(*) FROM primary_person
UNION ALL SELECT 'charges', count(*) FROM charges
UNION ALL SELECT 'damages', count(*) FROM damages
UNION ALL SELECT 'endorsements', count(*) FROM endorsements
UNION ALL SELECT 'restrictions', count(*) FROM restrictions
