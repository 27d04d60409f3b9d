WITH people AS (
    SELECT crash_ts::DATE AS crash_date, prsn_injry_sev_id = 'KILLED' AS killed,
        (received_ts > crash_ts + INTERVAL 720 HOUR) IS TRUE AS late
    FROM primary_person
    WHERE crash_ts IS NOT NULL
)
SELECT crash_date,
    count(*) FILTER (NOT late) AS person_count,
    count(*) FILTER (NOT late AND killed) AS killed_count,
    count(*) FILTER (late) AS late_count,
    count(*) FILTER (late AND killed) AS late_killed_count
FROM people
GROUP BY 1
