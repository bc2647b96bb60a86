WITH centres AS $zone_values, served AS (
    SELECT z.zone_id, b.spend, existing_pull, 1 / greatest(metres(z.lon, z.lat, b.lon, b.lat), 1) AS pull
    FROM centres z JOIN $pulled_blocks b ON b.lat BETWEEN z.lat - 0.01 AND z.lat + 0.01
    WHERE metres(z.lon, z.lat, b.lon, b.lat) < 1000
), trials AS (
    SELECT zone_id, city, z.lon, z.lat, count(pull) AS block_count,
           round(coalesce(sum(served.spend * pull / (pull + existing_pull)), 0), 2) AS capture
    FROM centres z JOIN $zone_profile USING (zone_id) LEFT JOIN served USING (zone_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY city ORDER BY capture DESC, zone_id) AS city_rank FROM trials
