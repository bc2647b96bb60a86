SELECT scenario_id, store, distance_m FROM $competitor_stores
