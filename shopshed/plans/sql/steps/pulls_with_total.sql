SELECT scenario_id, zone_id, block_id, store, pull, total AS total_pull FROM $saved_split
