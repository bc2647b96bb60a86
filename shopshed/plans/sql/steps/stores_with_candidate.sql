SELECT * EXCLUDE (factor) FROM $scenario_stores
