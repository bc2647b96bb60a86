SELECT DISTINCT scenario_id, store FROM $trade_zones JOIN store_zones USING (zone_id) JOIN $load_stores USING (store)
