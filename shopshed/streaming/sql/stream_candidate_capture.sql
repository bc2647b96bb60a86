WITH merged AS $merge_block_revisions
SELECT scenario_id, store, zone_count, capture, capture_share
FROM (WITH blocks AS (FROM merged) SELECT * FROM $rank_sites)
