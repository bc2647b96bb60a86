SELECT scenario_id, zone_id, store, is_candidate, distance_km, row_pos FROM $zone_report
