SELECT date_trunc('month', crash_ts)::DATE AS crash_month,
    date_diff('month', crash_ts, received_ts)::INT AS months_later,
    count(*) AS report_count,
    sum(count(*)) OVER (PARTITION BY crash_month ORDER BY months_later)
        / sum(count(*)) OVER (PARTITION BY crash_month) AS share_arrived
FROM unit
WHERE crash_ts IS NOT NULL AND received_ts IS NOT NULL
GROUP BY 1, 2
