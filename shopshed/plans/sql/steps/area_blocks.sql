SELECT * FROM $whole_zone_blocks UNION BY NAME SELECT *, true AS is_partial FROM $listed_blocks
