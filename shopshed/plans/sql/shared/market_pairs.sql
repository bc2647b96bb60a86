WITH pulls AS (
    SELECT block_id, zone_id, b.city, store, factor, coalesce(spend, 0) AS spend,
           greatest(metres(b.lon, b.lat, s.lon, s.lat), 1) AS distance_m, factor / distance_m AS pull
    FROM $load_blocks b JOIN $load_store_links USING (zone_id) JOIN $load_stores s USING (store)
    WHERE s.lon IS NOT NULL AND s.lat IS NOT NULL AND factor > 0
)
SELECT *, sum(pull) OVER (PARTITION BY block_id) AS total, pull / total * spend AS amount FROM pulls
