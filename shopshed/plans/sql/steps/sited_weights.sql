SELECT scenario_id, zone_id, store, finite(weight) AS weight FROM weights SEMI JOIN $load_sites USING (scenario_id)
