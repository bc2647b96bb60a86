SELECT scenario_id, block_id, min(metres(s.lon, s.lat, b.lon, b.lat)) AS distance_m
FROM $load_sites s JOIN $block_rows b ON metres(s.lon, s.lat, b.lon, b.lat) / 1000 < radius_km
WHERE block_id IS NOT NULL
GROUP BY ALL
