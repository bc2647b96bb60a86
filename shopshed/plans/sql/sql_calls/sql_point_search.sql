-- Each search stands in for a scenario of its own.
WITH lists AS $replace_scenario_lists, asked AS (SELECT * FROM $valid_requests WHERE request_kind = 'discover')
SELECT request_id, asked.scenario_id, list_name, entry, distance_m, list_pos
FROM asked JOIN (
    WITH sites AS (SELECT * REPLACE (request_id::VARCHAR AS scenario_id) FROM asked),
         formats AS (
             SELECT request_id::VARCHAR AS scenario_id, entry AS store_format
             FROM asked JOIN lists USING (scenario_id) WHERE table_name = 'formats'
         )
    SELECT scenario_id, 'zones' AS list_name, zone_id AS entry, distance_m, zone_pos AS list_pos FROM $trade_zones
    UNION ALL
    SELECT scenario_id, 'competitors', store, distance_m, store_pos FROM $competitor_stores
) entries ON entries.scenario_id = request_id::VARCHAR
