WITH all_rows AS $block_rows, cities AS (
    SELECT zone_id, city FROM all_rows WHERE city IS NOT NULL
    GROUP BY zone_id, city
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY count(*) DESC, city) = 1
)
SELECT zone_id, cities.city, z.lon, z.lat, count(DISTINCT block_id) AS block_count,
       round(coalesce(sum(spend), 0), 2) AS spend, round(max(metres(z.lon, z.lat, b.lon, b.lat)), 2) AS extent_m
FROM $zone_centroids z JOIN (SELECT DISTINCT * FROM all_rows) b USING (zone_id) LEFT JOIN cities USING (zone_id)
GROUP BY ALL
