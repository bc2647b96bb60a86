SELECT scenario_id, store, factor FROM $stores_in_weights LEFT JOIN $scenario_stores USING (scenario_id, store)
