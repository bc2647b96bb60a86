SELECT block_id, zone_id, lon, lat, coalesce(spend, 0) AS spend, coalesce(total, 0) AS existing_pull
FROM $load_blocks LEFT JOIN (SELECT block_id, sum(pull) AS total FROM $market_pairs GROUP BY ALL) USING (block_id)
