SELECT * FROM $effective_blocks WHERE NOT is_partial
