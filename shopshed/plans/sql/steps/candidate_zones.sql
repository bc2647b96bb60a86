SELECT scenario_id, row_no, cells[1] AS zone_id
FROM sheet_rows WHERE sheet = 'weights' AND row_no <> 0 AND cells[1] <> '' AND number(cells[2]) > 0
