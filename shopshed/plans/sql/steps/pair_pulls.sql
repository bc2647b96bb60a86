SELECT scenario_id, zone_id, block_id, store, pull FROM $saved_split
