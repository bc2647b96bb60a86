WITH report AS $evaluate_sites, headers AS (
    SELECT scenario_id, unnest(cells) AS store, generate_subscripts(cells, 1)::INT - 1 AS column_no
    FROM sheet_rows WHERE sheet = 'weights' AND row_no = 0
), lines AS (
    SELECT scenario_id, row_no, cells[1] AS zone_id FROM sheet_rows WHERE sheet = 'weights' AND row_no <> 0
)
SELECT scenario_id, row_no, column_no, zone_id, store, if(row_pos IS NULL, 0, capture) AS capture
FROM lines JOIN headers USING (scenario_id) LEFT JOIN report USING (scenario_id, zone_id, store)
WHERE column_no > 0 AND store <> '' AND zone_id <> '' AND scenario_id IN (SELECT scenario_id FROM report)
