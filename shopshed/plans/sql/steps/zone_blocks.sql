SELECT scenario_id, zone_id, block_id, lon, lat FROM $trade_zones JOIN $block_rows USING (zone_id)
