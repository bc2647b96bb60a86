WITH amounts AS $capture_matrix
SELECT scenario_id, 0 AS row_no, ['zone_id'] || list(store ORDER BY column_no) AS cells
FROM (SELECT DISTINCT scenario_id, column_no, store FROM amounts) GROUP BY scenario_id
UNION ALL
SELECT scenario_id, row_no, [zone_id] || list(printf('%.2f', capture) ORDER BY column_no)
FROM amounts GROUP BY scenario_id, row_no, zone_id
