(at_lon DOUBLE, at_lat DOUBLE, radius_km DOUBLE, scenario STRING)
RETURNS TABLE (store STRING, distance_m DOUBLE, store_pos INT)
COMMENT 'The stores linked to the zones around the point, or near them and of a format saved for the scenario'
RETURN
SELECT store, distance_m, row_number() OVER (ORDER BY distance_m, store)
FROM (
    -- A store is found through many zones, and is down to one row before its format is looked up.
    SELECT store, store_format, asked_by, distance_m, max(is_linked) AS is_linked
    FROM (
        SELECT store, store_format, is_linked, scenario AS asked_by, metres(lon, lat, site_lon, site_lat) AS distance_m
        FROM ($reached_zones) JOIN $database.zone_stores USING (zone_id)
        WHERE west <= box_east AND east >= box_west AND south <= box_north AND north >= box_south
    )
    GROUP BY store, store_format, asked_by, distance_m
)
LEFT JOIN (SELECT scenario_id, collect_set(store_format) AS chosen FROM $database.formats GROUP BY scenario_id)
    ON scenario_id = asked_by
WHERE is_linked OR array_contains(chosen, store_format) OR array_contains(chosen, '$all_formats')
