WITH rings AS (
    SELECT scenario_id, lon, lat, unnest([0, 500, 1000, 2000]) AS inner_m, unnest([500, 1000, 2000, 3000]) AS ring_m
    FROM $load_sites WHERE lon IS NOT NULL AND lat IS NOT NULL
), things AS (
    SELECT block_id, lon, lat, spend FROM $load_blocks
    UNION ALL BY NAME
    SELECT store, lon, lat, sales_area FROM $load_stores
), held AS (
    SELECT scenario_id, ring_m, block_id, spend, store, sales_area
    FROM rings r JOIN things t ON t.lat BETWEEN r.lat - 0.03 AND r.lat + 0.03
    WHERE metres(r.lon, r.lat, t.lon, t.lat) >= inner_m AND metres(r.lon, r.lat, t.lon, t.lat) < ring_m
)
SELECT scenario_id, ring_m, count(block_id) AS block_count, round(coalesce(sum(held.spend), 0), 2) AS spend,
       round(coalesce(sum(sum(held.spend)) OVER (PARTITION BY scenario_id ORDER BY ring_m), 0), 2) AS cumulative_spend,
       count(store) AS store_count, round(coalesce(sum(held.sales_area), 0), 2) AS sales_area
FROM rings LEFT JOIN held USING (scenario_id, ring_m)
GROUP BY scenario_id, ring_m
