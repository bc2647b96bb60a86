SELECT DISTINCT * FROM $block_rows JOIN block_filter USING (block_id) WHERE scenario_id IS NOT NULL
