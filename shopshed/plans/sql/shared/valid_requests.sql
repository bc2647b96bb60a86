SELECT DISTINCT *
FROM site_requests
WHERE scenario_id <> ''
  AND (request_kind = 'discover' AND abs(lon) <= 180 AND abs(lat) <= 90 AND isfinite(radius_km)
       OR request_kind = 'evaluate' AND store <> '' AND isfinite(sales_area))
