SELECT zone_id, coalesce(sum(spend), 0) AS spend, avg(lon) AS lon, avg(lat) AS lat FROM $load_blocks GROUP BY ALL
