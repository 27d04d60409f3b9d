WITH tokens AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.?)*"?|[^,]*)', 1) AS raw
    FROM charge_csv_lines
), split AS (
    SELECT *,
        [
            CASE WHEN field LIKE '"%'
                THEN replace(regexp_extract(field, '^"((?:[^"\\]|\\.?)*)', 1), '\"', '"')
                ELSE field
            END
            FOR field IN raw
        ] AS fields
    FROM tokens
), headers AS (
    SELECT file_id, line_text AS header, [lower(name) FOR name IN fields] AS names
    FROM split
    WHERE line_nbr = 1
)
SELECT file_id,
    nullif(fields[list_position(names, 'crash_id')], '') AS crash_id,
    nullif(fields[list_position(names, 'unit_nbr')], '') AS unit_nbr,
    nullif(fields[list_position(names, 'prsn_nbr')], '') AS prsn_nbr,
    nullif(fields[list_position(names, 'charge')], '') AS charge,
    nullif(fields[list_position(names, 'citation_nbr')], '') AS citation_nbr
FROM split LEFT JOIN headers USING (file_id)
WHERE line_nbr <> 1 AND trim(line_text, ' ') <> ''
