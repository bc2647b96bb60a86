WITH reached AS (
    SELECT DISTINCT scenario_id, s.lon, s.lat, zone_id
    FROM $load_sites s JOIN $block_rows b ON metres(s.lon, s.lat, b.lon, b.lat) / 1000 < radius_km
), measured AS (
    SELECT scenario_id, zone_id, floor(metres(s.lon, s.lat, z.lon, z.lat) * 100) / 100 AS distance_m
    FROM reached s JOIN $zone_centroids z USING (zone_id)
)
SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY distance_m, zone_id)::INT AS zone_pos FROM measured
