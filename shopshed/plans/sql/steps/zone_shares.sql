SELECT scenario_id, zone_id, store, total_sales_area, area_share, capture_share FROM $zone_report
