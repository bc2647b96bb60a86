-- Replays each scenario's requests one at a time.
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY requested_at, request_id) AS step,
           request_kind = 'discover' AS afresh
    FROM $valid_requests
), states AS (
    SELECT scenario_id, 0::BIGINT AS step, saved.scenario_id IS NOT NULL AS present,
           store, lon, lat, sales_area, radius_km, NULL::BIGINT AS last_request_id
    FROM $load_sites saved FULL JOIN (SELECT DISTINCT scenario_id FROM steps) USING (scenario_id)
    UNION ALL
    SELECT r.scenario_id, r.step, present OR afresh, if(afresh, NULL, r.store), if(afresh, r.lon, s.lon),
           if(afresh, r.lat, s.lat), if(afresh, NULL, r.sales_area), if(afresh, r.radius_km, s.radius_km), request_id
    FROM states s JOIN steps r ON r.scenario_id = s.scenario_id AND r.step = s.step + 1
)
SELECT * EXCLUDE (step, present) FROM states WHERE present QUALIFY step = max(step) OVER (PARTITION BY scenario_id)
