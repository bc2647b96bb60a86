SELECT scenario_id, zone_id, store, zone_pos, row_pos FROM $evaluate_sites
