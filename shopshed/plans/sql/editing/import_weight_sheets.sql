WITH headers AS (
    SELECT scenario_id, cells[2] AS candidate, unnest(cells) AS store, generate_subscripts(cells, 1) AS place
    FROM sheet_rows WHERE sheet = 'weights' AND row_no = 0
), kept AS (
    SELECT scenario_id, cells[1] AS zone_id, cells, min(row_no) OVER (PARTITION BY scenario_id, cells[1]) AS zone_pos
    FROM sheet_rows WHERE sheet = 'weights' AND row_no <> 0 AND number(cells[2]) > 0
)
SELECT scenario_id, zone_id, store, min(number(cells[place])) AS weight, store = candidate AS is_candidate, zone_pos
FROM kept JOIN headers USING (scenario_id)
WHERE place > 1 AND candidate <> '' AND store <> '' AND zone_id <> '' AND number(cells[place]) > 0
GROUP BY ALL
