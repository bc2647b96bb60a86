SELECT DISTINCT scenario_id, zone_id
FROM block_filter JOIN blocks USING (block_id)
WHERE scenario_id IS NOT NULL AND zone_id IS NOT NULL
