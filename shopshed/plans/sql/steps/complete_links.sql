SELECT store, zone_id FROM store_zones WHERE store IS NOT NULL AND zone_id IS NOT NULL
