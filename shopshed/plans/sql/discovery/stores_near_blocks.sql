SELECT block_id, store, min(metres(b.lon, b.lat, s.lon, s.lat)) AS distance_m
FROM $block_rows b JOIN $load_stores s USING (city)
WHERE block_id IS NOT NULL AND metres(b.lon, b.lat, s.lon, s.lat) < 500
GROUP BY ALL
