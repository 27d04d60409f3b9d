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
    CASE
        WHEN header IS NULL OR NOT list_has_all(names, ['crash_id', 'charge']) THEN 'bad_header'
        WHEN line_text = header THEN 'repeated_header'
        WHEN regexp_full_match(raw[-1], '"(?:[^"\\]|\\.)*\\?') THEN 'open_quote'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN NOT regexp_full_match(fields[list_position(names, 'crash_id')], '[0-9]+')
            THEN 'bad_crash_id'
        ELSE 'accepted'
    END AS verdict,
    count(*) AS line_count, min(line_nbr) AS first_line_nbr
FROM split LEFT JOIN headers USING (file_id)
WHERE line_nbr <> 1 AND trim(line_text, ' ') <> ''
GROUP BY 1, 2
