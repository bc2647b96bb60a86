WITH marked AS (
    SELECT scenario_id, zone_id, block_id, city, lon, lat, spend, p.zone_id IS NOT NULL AS is_partial
    FROM (SELECT DISTINCT scenario_id, zone_id FROM weights WHERE scenario_id IS NOT NULL)
    JOIN (SELECT DISTINCT * FROM $block_rows) USING (zone_id)
    LEFT JOIN $partial_zones p USING (scenario_id, zone_id)
)
SELECT * FROM marked m
WHERE NOT is_partial
   OR EXISTS (SELECT 1 FROM block_filter f WHERE f.scenario_id = m.scenario_id AND f.block_id = m.block_id)
