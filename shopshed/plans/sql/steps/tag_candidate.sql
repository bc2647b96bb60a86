SELECT scenario_id, zone_id, store, is_candidate, distance_km FROM $zone_report
