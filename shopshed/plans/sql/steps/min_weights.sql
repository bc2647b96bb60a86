SELECT scenario_id, zone_id, store, min(finite(weight)) AS weight
FROM weights
WHERE scenario_id IS NOT NULL AND zone_id IS NOT NULL AND store IS NOT NULL
GROUP BY ALL
