WITH saved AS $demand_capture, edited AS $evaluate_sites
SELECT scenario_id, zone_id, store,
       CASE WHEN e.row_pos IS NULL THEN 'saved_only' WHEN s.row_pos IS NULL THEN 'edited_only' ELSE 'both' END
           AS presence,
       s.capture AS capture_saved, e.capture AS capture_edited,
       round(coalesce(e.capture, 0) - coalesce(s.capture, 0), 2) AS difference
FROM saved s FULL JOIN edited e USING (scenario_id, zone_id, store)
WHERE scenario_id IN (SELECT scenario_id FROM saved INTERSECT SELECT scenario_id FROM edited)
