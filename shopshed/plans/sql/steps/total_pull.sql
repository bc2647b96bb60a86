SELECT DISTINCT scenario_id, block_id, total AS total_pull FROM $saved_split
