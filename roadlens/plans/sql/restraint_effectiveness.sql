WITH occupants AS (
    SELECT crash_id, unit_nbr, prsn_rest_id AS restraint, count(DISTINCT prsn_nbr) AS users,
        count(DISTINCT prsn_nbr) FILTER (prsn_injry_sev_id = 'KILLED') AS killed
    FROM primary_person
    WHERE prsn_nbr IS NOT NULL AND prsn_injry_sev_id NOT IN ('NA', 'UNKNOWN')
    GROUP BY 1, 2, 3
)
SELECT held.restraint, count(*) AS vehicle_count,
    sum(held.killed)::BIGINT AS restrained_killed, sum(loose.killed)::BIGINT AS unrestrained_killed,
    sum(held.killed * loose.users / (held.users + loose.users))
        / nullif(sum(loose.killed * held.users / (held.users + loose.users)), 0) AS relative_risk
FROM occupants held JOIN occupants loose USING (crash_id, unit_nbr)
WHERE held.restraint IN ('BELT', 'CHILD SEAT', 'HELMET') AND loose.restraint = 'NONE'
GROUP BY 1
