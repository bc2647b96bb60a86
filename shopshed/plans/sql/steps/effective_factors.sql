SELECT scenario_id, zone_id, store, factor * weight AS attractiveness, half_away(attractiveness, 2) AS effective_factor
FROM $min_weights LEFT JOIN $scenario_stores USING (scenario_id, store)
