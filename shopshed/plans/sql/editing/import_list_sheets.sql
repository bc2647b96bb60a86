WITH layouts AS (
    SELECT scenario_id, sheet, list_position(cells, header) AS entry_at,
           if(sheet = 'factors', list_position(cells, 'factor'), NULL) AS factor_at
    FROM sheet_rows
    JOIN (VALUES ('factors', 'nombre'), ('block_filter', 'ID_MANZANAS'), ('formats', 'Formatos')) h(sheet, header)
        USING (sheet)
    WHERE row_no = 0
)
SELECT scenario_id, sheet, row_no, cells[entry_at] AS entry, number(cells[factor_at]) AS factor
FROM sheet_rows JOIN layouts USING (scenario_id, sheet)
WHERE row_no <> 0 AND cells[entry_at] <> '' AND (sheet <> 'factors' OR factor_at IS NOT NULL)
