WITH zips AS (
    SELECT drvr_lic_state_id, left(drvr_zip, 5) AS zip5, count(DISTINCT crash_id) AS crash_count,
        count(DISTINCT crash_id) FILTER (prsn_alc_rslt_id = 'Positive') AS alcohol_crashes
    FROM primary_person
    WHERE drvr_lic_state_id IS NOT NULL AND regexp_matches(drvr_zip, '^[0-9]{5}')
    GROUP BY 1, 2
)
SELECT drvr_lic_state_id, zip5,
    row_number() OVER (PARTITION BY drvr_lic_state_id ORDER BY alcohol_crashes DESC, zip5)::INT
        AS position,
    crash_count, alcohol_crashes, alcohol_crashes / crash_count AS alcohol_share
FROM zips
WHERE alcohol_crashes > 0
QUALIFY position <= 5
