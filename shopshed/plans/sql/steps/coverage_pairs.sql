SELECT scenario_id, zone_id, store FROM $discover_sites WHERE covered = 1
