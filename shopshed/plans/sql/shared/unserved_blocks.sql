WITH clean AS $load_blocks
SELECT * FROM clean
WHERE block_id NOT IN (SELECT block_id FROM clean b JOIN $load_stores s ON metres(b.lon, b.lat, s.lon, s.lat) < 500)
