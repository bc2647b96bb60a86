SELECT store, zone_id, count(*) AS copies
FROM store_zones
WHERE store IN (SELECT store FROM $load_stores) AND zone_id IN (SELECT zone_id FROM $load_blocks)
GROUP BY ALL
