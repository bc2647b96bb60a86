SELECT scenario_id, entry AS store, factor FROM $replace_scenario_lists WHERE table_name = 'factors'
