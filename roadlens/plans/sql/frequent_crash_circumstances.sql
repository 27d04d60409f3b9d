WITH RECURSIVE labels AS (
    SELECT crash_id, 'factor=' AS kind, contrib_factr_id AS label FROM unit
    UNION SELECT crash_id, 'style=', veh_body_styl_id FROM unit
    UNION SELECT crash_id, 'licence=', drvr_lic_type_id FROM primary_person
), held AS (
    SELECT crash_id, kind || label AS item
    FROM labels
    WHERE crash_id IS NOT NULL AND label NOT IN ('NA', 'NONE', 'UNKNOWN')
    QUALIFY 100 * count(*) OVER (PARTITION BY item) >= (SELECT count(DISTINCT crash_id) FROM labels)
), itemsets AS (
    SELECT crash_id, [item] AS itemset FROM held
    UNION ALL
    SELECT crash_id, list_append(itemset, item)
    FROM itemsets JOIN held USING (crash_id)
    WHERE len(itemset) < 4 AND item > itemset[-1]
)
SELECT array_to_string(itemset, '|') AS items, len(itemset)::INT AS item_count,
    count(*) AS crash_count, count(fatal) AS fatal_crashes
FROM itemsets
LEFT JOIN (
    SELECT DISTINCT crash_id, true AS fatal FROM primary_person WHERE prsn_injry_sev_id = 'KILLED'
) USING (crash_id)
GROUP BY itemset
HAVING 100 * count(*) >= (SELECT count(DISTINCT crash_id) FROM labels)
