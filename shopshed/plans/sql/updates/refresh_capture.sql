WITH merged AS $merge_block_revisions, touched AS (
    SELECT zone_id FROM $load_blocks SEMI JOIN block_revisions USING (block_id)
    UNION
    SELECT zone_id FROM merged WHERE revision_id IS NOT NULL
)
SELECT scenario_id, zone_id, store, capture, distance_km,
       EXISTS (SELECT 1 FROM weights w JOIN touched USING (zone_id) WHERE w.scenario_id = c.scenario_id) AS refreshed
FROM (WITH blocks AS (FROM merged) SELECT * FROM $demand_capture) c
