SELECT zone_id, avg(lon) AS lon, avg(lat) AS lat FROM $block_rows WHERE zone_id IS NOT NULL GROUP BY ALL
