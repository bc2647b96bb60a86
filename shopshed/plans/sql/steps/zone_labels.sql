SELECT DISTINCT scenario_id, zone_id, zone_id || if(p.zone_id IS NULL, '', '"') AS zone_label
FROM weights w LEFT JOIN $partial_zones p USING (scenario_id, zone_id)
WHERE w.scenario_id IS NOT NULL AND w.zone_id IS NOT NULL
