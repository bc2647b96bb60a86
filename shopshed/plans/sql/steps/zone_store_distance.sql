WITH centres AS (
    SELECT scenario_id, zone_id, avg(lon) AS lon, avg(lat) AS lat
    FROM $effective_blocks GROUP BY ALL HAVING count(block_id) > 0
)
SELECT scenario_id, zone_id, store, metres(z.lon, z.lat, s.lon, s.lat) AS distance_m
FROM $min_weights JOIN centres z USING (scenario_id, zone_id) LEFT JOIN $scenario_stores s USING (scenario_id, store)
