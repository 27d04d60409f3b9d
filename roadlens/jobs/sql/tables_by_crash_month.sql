WITH months AS (
    SELECT crash_id, date_trunc('month', min(crash_ts))::DATE AS crash_month
    FROM (
        SELECT crash_id, crash_ts FROM unit UNION ALL SELECT crash_id, crash_ts FROM primary_person
    )
    GROUP BY 1
), all_rows (table_name, crash_id, received_ts) AS (
    SELECT 'unit', crash_id, received_ts FROM unit
    UNION ALL SELECT 'primary_person', crash_id, received_ts FROM primary_person
    UNION ALL SELECT 'charges', crash_id, received_ts FROM charges
    UNION ALL SELECT 'damages', crash_id, NULL FROM damages
    UNION ALL SELECT 'endorsements', crash_id, NULL FROM endorsements
    UNION ALL SELECT 'restrictions', crash_id, NULL FROM restrictions
)
SELECT table_name, crash_month, count(*) AS row_count, count(DISTINCT crash_id) AS crash_count,
    max(received_ts) AS last_received_ts
FROM all_rows LEFT JOIN months USING (crash_id)
GROUP BY 1, 2
