SELECT scenario_id, NULL::VARCHAR AS store, lon, lat, NULL::DOUBLE AS sales_area, radius_km,
       request_id AS last_request_id
FROM $valid_requests
WHERE request_kind = 'discover'
QUALIFY row_number() OVER (PARTITION BY scenario_id ORDER BY requested_at DESC, request_id DESC) = 1
