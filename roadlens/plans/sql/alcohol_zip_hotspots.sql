WITH zips AS (
    SELECT left(drvr_zip, 5) AS zip5, count(DISTINCT crash_id) AS crash_count,
        count(DISTINCT crash_id) FILTER (prsn_alc_rslt_id = 'Positive') AS alcohol_crashes
    FROM primary_person
    WHERE crash_id IS NOT NULL AND regexp_matches(drvr_zip, '^[0-9]{5}')
    GROUP BY 1
)
SELECT *, crash_count * (sum(alcohol_crashes) OVER () / sum(crash_count) OVER ()) AS expected,
    sqrt(alcohol_crashes) + sqrt(alcohol_crashes + 1) - sqrt(4 * expected + 1) AS score
FROM zips
QUALIFY score >= 3
