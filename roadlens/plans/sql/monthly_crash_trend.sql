WITH crashes AS (
    SELECT date_trunc('month', min(crash_ts))::DATE AS crash_month,
        bool_or(prsn_injry_sev_id = 'KILLED') AS fatal,
        bool_or(prsn_alc_rslt_id = 'Positive') AS alcohol,
        crash_id IN (SELECT crash_id FROM charges WHERE charge LIKE '%SPEED%') AS speeding
    FROM primary_person
    WHERE crash_id IS NOT NULL
    GROUP BY crash_id
), months AS (
    SELECT crash_month, count(*) AS crash_count, count(*) FILTER (fatal) AS fatal_crashes,
        count(*) FILTER (alcohol) AS alcohol_crashes, count(*) FILTER (speeding) AS speeding_crashes
    FROM crashes
    WHERE crash_month IS NOT NULL
    GROUP BY 1
)
SELECT m.*, m.crash_count / p.crash_count AS ratio_to_previous
FROM months m LEFT JOIN months p ON p.crash_month + INTERVAL 1 MONTH = m.crash_month
