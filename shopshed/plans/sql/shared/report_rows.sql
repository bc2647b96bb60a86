-- The zone report for the "candidates" given by scenario and store.
WITH totals AS (
    SELECT d.*, c.store IS NOT NULL AS is_candidate,
           coalesce(sum(d.sales_area) OVER zone, 0) AS total_sales_area,
           round(coalesce(sum(capture) OVER zone, 0), 2) AS total_capture
    FROM $demand_capture d LEFT JOIN candidates c USING (scenario_id, store)
    WINDOW zone AS (PARTITION BY scenario_id, zone_id)
)
SELECT scenario_id, zone_id, store, zone_label, is_candidate,
       row_number() OVER (
           PARTITION BY scenario_id, zone_id ORDER BY is_candidate DESC, distance_km NULLS LAST, store
       )::INT AS row_pos,
       sales_area, total_sales_area, sales_area / if(total_sales_area > 0, total_sales_area, 1) AS area_share,
       effective_factor, distance_km, capture, capture / if(total_capture > 0, total_capture, 1) AS capture_share
FROM totals
