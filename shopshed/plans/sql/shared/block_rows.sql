SELECT block_id, zone_id, city, within(lon, 180) AS lon, within(lat, 90) AS lat, finite(spend) AS spend
FROM blocks
