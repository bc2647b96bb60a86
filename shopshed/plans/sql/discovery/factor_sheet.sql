SELECT scenario_id, store, factor, distance_m, store_pos FROM $competitor_stores JOIN $load_stores USING (store)
