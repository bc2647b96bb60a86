WITH zones AS $trade_zones, known AS $load_stores, near AS (
    SELECT DISTINCT zone_id, store, store_format
    FROM $block_rows b JOIN known s ON b.city = s.city AND metres(b.lon, b.lat, s.lon, s.lat) < 500
), names AS (
    SELECT scenario_id, store
    FROM zones JOIN near USING (zone_id) JOIN formats USING (scenario_id)
    WHERE formats.store_format IN (near.store_format, '--todos--')
    UNION
    SELECT scenario_id, store FROM zones JOIN store_zones USING (zone_id)
), measured AS (
    SELECT scenario_id, names.store, metres(s.lon, s.lat, site.lon, site.lat) AS distance_m
    FROM names JOIN known s USING (store) JOIN $load_sites site USING (scenario_id)
)
SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY distance_m NULLS FIRST, store)::INT AS store_pos
FROM measured
