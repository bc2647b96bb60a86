WITH lists AS $replace_scenario_lists, earlier AS $competitor_stores, later AS (
    WITH formats AS (SELECT scenario_id, entry AS store_format FROM lists WHERE table_name = 'formats')
    SELECT * FROM $competitor_stores
)
SELECT scenario_id, store,
       CASE WHEN later.store_pos IS NULL THEN 'dropped' WHEN earlier.store_pos IS NULL THEN 'added' ELSE 'kept' END
           AS change,
       store_format, coalesce(later.distance_m, earlier.distance_m) AS distance_m, later.store_pos
FROM earlier FULL JOIN later USING (scenario_id, store) JOIN $load_stores USING (store)
