-- The saved tables stand in for the input tables of the same name.
WITH merged AS $merge_block_revisions, links AS $load_store_links, requested AS $apply_site_requests,
     new_weights AS $replace_scenario_weights, lists AS $replace_scenario_lists,
     named AS (SELECT DISTINCT scenario_id, store FROM $import_weight_sheets WHERE is_candidate)
SELECT * FROM (
    WITH blocks AS (FROM merged), store_zones AS (SELECT store, zone_id FROM links), weights AS (FROM new_weights),
         sites AS (
             SELECT s.* REPLACE (coalesce(n.store, s.store) AS store)
             FROM requested s LEFT JOIN named n USING (scenario_id)
         ),
         factors AS (SELECT scenario_id, entry AS store, factor FROM lists WHERE table_name = 'factors'),
         block_filter AS (SELECT scenario_id, entry AS block_id FROM lists WHERE table_name = 'block_filter'),
         formats AS (SELECT scenario_id, entry AS store_format FROM lists WHERE table_name = 'formats')
    SELECT scenario_id, sites.store, sales_area, last_request_id, coalesce(z.found, 0) AS zone_count,
           coalesce(c.found, 0) AS competitor_count, capture, capture_share, site_rank
    FROM sites
    LEFT JOIN (SELECT scenario_id, count(*) AS found FROM $trade_zones GROUP BY ALL) z USING (scenario_id)
    LEFT JOIN (SELECT scenario_id, count(*) AS found FROM $competitor_stores GROUP BY ALL) c USING (scenario_id)
    LEFT JOIN $rank_sites USING (scenario_id)
)
