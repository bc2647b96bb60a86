SELECT s.* REPLACE (coalesce(c.store, s.store) AS store)
FROM $load_sites s
LEFT JOIN (SELECT DISTINCT scenario_id, store FROM $import_weight_sheets WHERE is_candidate) c USING (scenario_id)
