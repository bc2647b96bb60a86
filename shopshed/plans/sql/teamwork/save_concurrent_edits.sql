-- What one analyst alone would leave.
WITH lists AS $replace_scenario_lists
SELECT 'sites' AS table_name, scenario_id, NULL::VARCHAR AS zone_id, store AS entry, sales_area AS amount
FROM $renamed_sites
UNION ALL SELECT 'weights', scenario_id, zone_id, store, weight FROM $replace_scenario_weights
UNION ALL SELECT table_name, scenario_id, NULL, entry, factor FROM lists
UNION ALL SELECT 'trade_zones', scenario_id, zone_id, NULL, distance_m FROM $trade_zones
UNION ALL SELECT 'competitor_stores', scenario_id, NULL, store, distance_m FROM (
    WITH formats AS (SELECT scenario_id, entry AS store_format FROM lists WHERE table_name = 'formats')
    SELECT * FROM $competitor_stores
)
