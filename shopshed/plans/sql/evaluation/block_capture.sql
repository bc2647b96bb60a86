SELECT scenario_id, zone_id, block_id, store, distance_m, capture FROM $saved_split WHERE NOT failed
