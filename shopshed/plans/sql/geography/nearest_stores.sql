WITH near AS (
    SELECT block_id, store, metres(b.lon, b.lat, s.lon, s.lat) AS distance_m
    FROM $load_blocks b JOIN $load_stores s ON metres(b.lon, b.lat, s.lon, s.lat) < 2000
)
SELECT block_id, row_number() OVER (PARTITION BY block_id ORDER BY distance_m, store)::INT AS store_rank,
       store, distance_m
FROM near QUALIFY store_rank <= 3
