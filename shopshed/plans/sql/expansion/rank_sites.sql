WITH sums AS (
    SELECT scenario_id, s.store, s.sales_area, count(capture) FILTER (c.store = s.store) AS zone_count,
           round(sum(capture) FILTER (c.store = s.store), 2) AS own, round(sum(capture), 2) AS scenario_capture
    FROM $demand_capture c JOIN $load_sites s USING (scenario_id)
    GROUP BY ALL
)
SELECT scenario_id, store, zone_count, own AS capture, scenario_capture,
       CASE WHEN scenario_capture > 0 THEN own / scenario_capture END AS capture_share,
       CASE WHEN sales_area > 0 THEN own / sales_area END AS capture_per_m2,
       row_number() OVER (ORDER BY own DESC, scenario_id) AS site_rank
FROM sums WHERE zone_count > 0
