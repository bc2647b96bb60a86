-- Every identified block of a scenario with every store weighted in its zone.
WITH measured AS (
    SELECT scenario_id, zone_id, block_id, store, spend, factor, weight,
           coalesce(is_candidate, false) AS is_candidate, metres(b.lon, b.lat, s.lon, s.lat) AS exact_m
    FROM $min_weights w
    JOIN $effective_blocks b USING (scenario_id, zone_id)
    LEFT JOIN $scenario_stores s USING (scenario_id, store)
    WHERE block_id IS NOT NULL
)
SELECT * EXCLUDE (exact_m), half_away(exact_m, 2) AS distance_m FROM measured
