-- The edited rows stand in for the saved tables of the same name.
WITH imported AS $import_weight_sheets, lists AS $replace_scenario_lists, saved_sites AS $load_sites
SELECT scenario_id, zone_id, store, zone_label, is_candidate, zone_pos, row_pos, sales_area, total_sales_area,
       area_share, effective_factor, distance_km, capture, capture_share
FROM (
    WITH candidates AS (SELECT DISTINCT scenario_id, store FROM imported WHERE is_candidate),
         sites AS (SELECT s.* REPLACE (c.store AS store) FROM saved_sites s JOIN candidates c USING (scenario_id)),
         weights AS (SELECT scenario_id, zone_id, store, weight FROM imported),
         factors AS (SELECT scenario_id, entry AS store, factor FROM lists WHERE table_name = 'factors'),
         block_filter AS (SELECT scenario_id, entry AS block_id FROM lists WHERE table_name = 'block_filter')
    SELECT * FROM $report_rows
)
JOIN (SELECT DISTINCT scenario_id, zone_id, zone_pos FROM imported) USING (scenario_id, zone_id)
