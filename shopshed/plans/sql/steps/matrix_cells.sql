WITH spread AS (
    SELECT scenario_id, row_no, cells[1] AS zone_id, unnest(cells) AS cell,
           generate_subscripts(cells, 1)::INT - 1 AS column_no, cells[2] AS second_cell
    FROM sheet_rows WHERE sheet = 'weights'
)
SELECT scenario_id, line.row_no, column_no, line.zone_id, header.cell AS store, line.cell, number(line.cell) AS weight
FROM spread line JOIN spread header USING (scenario_id, column_no)
WHERE header.row_no = 0 AND line.row_no <> 0 AND column_no > 0
  AND header.second_cell <> '' AND header.cell <> '' AND line.zone_id <> ''
