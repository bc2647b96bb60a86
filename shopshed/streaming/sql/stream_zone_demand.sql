SELECT zone_id, count(*) AS block_count, round(coalesce(sum(spend), 0), 2) AS spend, avg(lon) AS lon, avg(lat) AS lat
FROM $merge_block_revisions WHERE zone_id IS NOT NULL
GROUP BY ALL
