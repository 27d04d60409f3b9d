WITH held AS (
    SELECT DISTINCT crash_id, unit_nbr, trim(upper(replace(charge, 'ß', 'SS')), ' ') AS wording
    FROM charges
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND charge IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY wording) AS vehicles FROM held
)
SELECT a.wording AS wording_a, b.wording AS wording_b, count(*) AS vehicles_both,
    a.vehicles AS vehicles_a, b.vehicles AS vehicles_b,
    count(*) * (SELECT count(DISTINCT (crash_id, unit_nbr)) FROM held) / (a.vehicles * b.vehicles)
        AS lift
FROM counted a JOIN counted b USING (crash_id, unit_nbr)
WHERE a.wording < b.wording
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 2
