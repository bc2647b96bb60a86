WITH imported AS $import_weight_sheets
SELECT scenario_id, zone_id, store, finite(weight) AS weight FROM weights ANTI JOIN imported USING (scenario_id)
UNION ALL
SELECT scenario_id, zone_id, store, weight FROM imported
