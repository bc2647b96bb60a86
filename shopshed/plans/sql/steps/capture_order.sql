SELECT scenario_id, zone_id, store, distance_km, row_pos FROM $demand_capture
