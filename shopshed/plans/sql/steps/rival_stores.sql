SELECT scenario_id, store, lon, lat FROM $scenario_stores WHERE NOT is_candidate
