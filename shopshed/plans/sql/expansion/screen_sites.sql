WITH offers AS (
    SELECT scenario_id, zone_id, NULL AS store, lon, lat, 1 AS factor
    FROM $trade_zones JOIN $load_sites USING (scenario_id)
    UNION ALL
    SELECT scenario_id, zone_id, store, lon, lat, s.factor
    FROM $discover_sites JOIN $load_stores s USING (store) WHERE covered = 1
), measured AS (
    SELECT scenario_id, zone_id, store, block_id, spend, factor, metres(b.lon, b.lat, o.lon, o.lat) AS exact_m
    FROM offers o JOIN (SELECT DISTINCT * FROM $block_rows) b USING (zone_id)
), variants AS (
    SELECT *, 0 AS variant, half_away(exact_m, 2) AS distance_m, factor / nullif(distance_m, 0) AS pull FROM measured
)
SELECT scenario_id, zone_id, count(DISTINCT store) AS competitors,
       round(coalesce(sum(capture) FILTER (store IS NULL), 0), 2) AS candidate_capture,
       round(coalesce(sum(capture) FILTER (store IS NOT NULL), 0), 2) AS competitor_capture
FROM $split_spend WHERE NOT failed
GROUP BY ALL
