SELECT scenario_id, zone_id, coalesce(sum(sales_area), 0) AS total_sales_area,
       round(coalesce(sum(capture), 0), 2) AS total_capture
FROM $demand_capture GROUP BY ALL
