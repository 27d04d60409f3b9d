WITH crashes AS (
    SELECT vin, min(crash_ts)::DATE AS day, bool_or(veh_hnr_fl = 'Y') AS fled,
        day - lag(day) OVER (PARTITION BY vin ORDER BY day) AS gap
    FROM unit
    WHERE crash_id IS NOT NULL AND length(vin) = 17
    GROUP BY vin, crash_id
)
SELECT vin, count(*) AS crash_count, count(*) FILTER (fled) AS hit_and_run_crashes,
    min(day) AS first_date, max(day) AS last_date, min(gap)::INT AS min_gap_days
FROM crashes
GROUP BY 1
HAVING count(*) >= 2
