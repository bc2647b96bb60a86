(at_lon DOUBLE, at_lat DOUBLE, radius_km DOUBLE)
RETURNS TABLE (zone_id STRING, distance_m DOUBLE, zone_pos INT)
COMMENT 'The zones with a block inside the radius, nearest centroid first'
RETURN
SELECT zone_id, distance_m, row_number() OVER (ORDER BY distance_m, zone_id)
FROM (
    SELECT zone_id, floor(metres(lon, lat, site_lon, site_lat) * 100) / 100D AS distance_m
    FROM ($reached_zones)
    JOIN (
        SELECT *, try_divide(lon_sum, lon_count) AS lon, try_divide(lat_sum, lat_count) AS lat FROM $database.zone_index
    ) USING (zone_id)
    -- The boxes of a reached zone and the circle always meet. Saying so lets the scan skip the others.
    WHERE west <= box_east AND east >= box_west AND south <= box_north AND north >= box_south
)
