SELECT * EXCLUDE (row_pos) FROM $demand_capture
