SELECT exact.*, listed.distance_m AS truncated_m
FROM $zone_site_distance exact JOIN $trade_zones listed USING (scenario_id, zone_id)
