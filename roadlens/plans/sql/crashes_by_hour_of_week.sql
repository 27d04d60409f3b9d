WITH crashes AS (
    SELECT min(crash_ts) AS crashed,
        bool_or(prsn_injry_sev_id = 'KILLED') AS fatal,
        bool_or(prsn_alc_rslt_id = 'Positive') AS alcohol,
        crash_id IN (SELECT crash_id FROM charges WHERE charge LIKE '%SPEED%') AS speeding
    FROM primary_person
    WHERE crash_id IS NOT NULL
    GROUP BY crash_id
)
SELECT isodow(crashed)::INT AS weekday, hour(crashed)::INT AS hour, count(*) AS crash_count,
    count(*) FILTER (fatal) AS fatal_crashes, count(*) FILTER (alcohol) AS alcohol_crashes,
    count(*) FILTER (speeding) AS speeding_crashes
FROM crashes
WHERE crashed IS NOT NULL
GROUP BY 1, 2
