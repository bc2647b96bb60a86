WITH unmoved AS (
    SELECT site.* REPLACE (s.lon AS lon, s.lat AS lat), metres(s.lon, s.lat, site.lon, site.lat) AS moved_m
    FROM $load_sites site JOIN $load_stores s USING (store)
)
SELECT scenario_id, unmoved.store, moved_m, at_store.capture AS capture_old, at_site.capture AS capture_new,
       round(capture_new - capture_old, 2) AS gain
FROM unmoved
JOIN $rank_sites at_site USING (scenario_id)
LEFT JOIN (WITH sites AS (FROM unmoved) SELECT * FROM $rank_sites) at_store USING (scenario_id)
