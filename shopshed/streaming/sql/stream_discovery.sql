WITH sites AS (
    SELECT * FROM $valid_requests
    WHERE request_kind = 'discover'
    QUALIFY row_number() OVER (PARTITION BY scenario_id ORDER BY requested_at DESC, request_id DESC) = 1
), entries AS (
    SELECT scenario_id, 'zones' AS list_name, zone_id AS entry, distance_m, zone_pos AS list_pos FROM $trade_zones
    UNION ALL
    SELECT scenario_id, 'competitors', store, distance_m, store_pos FROM $competitor_stores
)
SELECT entries.*, request_id FROM entries JOIN sites USING (scenario_id)
