WITH zones AS (
    SELECT scenario_id, zone_id, lon, lat, count(*) OVER (PARTITION BY scenario_id) AS size
    FROM $trade_zones JOIN $load_sites USING (scenario_id)
)
SELECT a.scenario_id AS scenario_a, b.scenario_id AS scenario_b, count(*) AS shared_zones,
       count(*) / (min(a.size + b.size) - count(*)) AS jaccard, round(coalesce(sum(spend), 0), 2) AS shared_spend,
       min(metres(a.lon, a.lat, b.lon, b.lat)) AS distance_m
FROM zones a JOIN zones b USING (zone_id) LEFT JOIN $zone_values USING (zone_id)
WHERE a.scenario_id < b.scenario_id
GROUP BY ALL
