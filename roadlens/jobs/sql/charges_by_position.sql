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
)
SELECT file_id,
    nullif(fields[1], '') AS _c0,
    nullif(fields[2], '') AS _c1,
    nullif(fields[3], '') AS _c2,
    nullif(fields[4], '') AS _c3,
    nullif(fields[5], '') AS _c4
FROM split
WHERE trim(line_text, ' ') <> ''
