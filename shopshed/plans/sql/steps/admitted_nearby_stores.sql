SELECT DISTINCT scenario_id, store, s.store_format
FROM $trade_zones
JOIN $block_rows b USING (zone_id)
JOIN $load_stores s USING (city)
JOIN formats USING (scenario_id)
WHERE metres(b.lon, b.lat, s.lon, s.lat) < 500 AND formats.store_format IN (s.store_format, '--todos--')
