WITH report AS $zone_report
SELECT DISTINCT scenario_id, 0 AS row_no,
       ['ZONA', 'Tiendas', 'SV', 'Total SV', '% SV', 'Factor', 'Dis (Km)', 'Captura Final', '% Captura Final'] AS cells
FROM report
UNION ALL
SELECT scenario_id, row_number() OVER (PARTITION BY scenario_id ORDER BY zone_id, row_pos)::INT,
       [zone_label, store, printf('%.2f', half_away(sales_area, 2)), printf('%.2f', half_away(total_sales_area, 2)),
        printf('%.6f', half_away(area_share, 6)), printf('%.2f', effective_factor), printf('%.3f', distance_km),
        printf('%.2f', half_away(capture, 2)), printf('%.6f', half_away(capture_share, 6))]
FROM report
