SELECT scenario_id, zone_id, block_id, store, spend, capture FROM $saved_split
