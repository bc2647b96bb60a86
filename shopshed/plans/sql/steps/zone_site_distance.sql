SELECT scenario_id, zone_id, metres(s.lon, s.lat, z.lon, z.lat) AS distance_m
FROM $trade_zones JOIN $load_sites s USING (scenario_id) JOIN $zone_centroids z USING (zone_id)
