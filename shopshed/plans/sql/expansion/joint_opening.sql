WITH pulls AS (
    SELECT scenario_id, store, spend, existing_pull,
           factor * weight / greatest(metres(b.lon, b.lat, s.lon, s.lat), 1) AS pull,
           sum(pull) OVER (PARTITION BY block_id) AS new_pull
    FROM $scenario_stores s JOIN $min_weights USING (scenario_id, store) JOIN $pulled_blocks b USING (zone_id)
    WHERE is_candidate AND s.lon IS NOT NULL AND s.lat IS NOT NULL AND factor > 0 AND weight > 0
      AND store NOT IN (SELECT store FROM $load_stores)
)
SELECT scenario_id, store, round(sum(spend * pull / (existing_pull + pull)), 2) AS capture_alone,
       round(sum(spend * pull / (existing_pull + new_pull)), 2) AS capture_together
FROM pulls GROUP BY ALL
