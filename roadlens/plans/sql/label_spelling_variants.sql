WITH labels AS (
    FROM (SELECT veh_make_id, veh_body_styl_id, veh_color_id, veh_hnr_fl FROM unit)
    UNPIVOT (spelling FOR column_name IN (COLUMNS(*)))
    UNION ALL
    FROM (
        SELECT prsn_gndr_id, prsn_injry_sev_id, prsn_airbag_id, prsn_alc_rslt_id,
            drvr_lic_type_id, drvr_lic_state_id
        FROM primary_person
    )
    UNPIVOT (spelling FOR column_name IN (COLUMNS(*)))
), spellings AS (
    SELECT column_name, spelling, count(*) AS row_count,
        trim(regexp_replace(upper(replace(spelling, 'ß', 'SS')), '[ \t\x{A0}]+', ' ', 'g'), ' ')
            AS label
    FROM labels
    GROUP BY 1, 2
)
SELECT column_name, spelling, first(spelling) OVER usual AS usual_spelling,
    row_count, first(row_count) OVER usual AS usual_row_count
FROM spellings
WINDOW usual AS (PARTITION BY column_name, label ORDER BY row_count DESC, spelling)
QUALIFY spelling <> usual_spelling
