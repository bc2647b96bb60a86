SELECT DISTINCT scenario_id, store, is_candidate IS NOT NULL AS is_known
FROM weights w LEFT JOIN $scenario_stores USING (scenario_id, store)
WHERE w.scenario_id IS NOT NULL AND w.store IS NOT NULL
