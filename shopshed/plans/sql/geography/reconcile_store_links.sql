WITH known AS $load_stores, near AS (
    SELECT zone_id, store, count(*) AS blocks_near
    FROM $load_blocks b JOIN known s USING (city)
    WHERE metres(b.lon, b.lat, s.lon, s.lat) < 500
    GROUP BY ALL
)
SELECT zone_id, store,
       CASE WHEN copies IS NULL THEN 'near_only' WHEN blocks_near IS NULL THEN 'link_only' ELSE 'both' END AS evidence,
       coalesce(blocks_near, 0) AS near_blocks, round(metres(z.lon, z.lat, s.lon, s.lat) / 1000, 3) AS distance_km
FROM near FULL JOIN $load_store_links USING (zone_id, store)
JOIN $zone_values z USING (zone_id)
JOIN known s USING (store)
