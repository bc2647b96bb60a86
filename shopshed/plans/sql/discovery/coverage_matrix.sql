WITH zones AS $trade_zones, headers AS (
    SELECT scenario_id, list(store ORDER BY store_pos) AS names FROM $competitor_stores GROUP BY ALL
), flags AS (
    SELECT scenario_id, zone_id, list(covered::VARCHAR ORDER BY store_pos) AS flags FROM $discover_sites GROUP BY ALL
)
SELECT DISTINCT scenario_id, 0 AS row_no, ['zone_id'] || coalesce(names, []) AS cells
FROM zones LEFT JOIN headers USING (scenario_id)
UNION ALL
SELECT scenario_id, zone_pos, [zone_id] || coalesce(flags, [])
FROM zones LEFT JOIN flags USING (scenario_id, zone_id)
