SELECT scenario_id, zone_id, block_id, store, spend, factor, weight, distance_m FROM $model_pairs
