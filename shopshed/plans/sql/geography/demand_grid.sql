WITH things AS (
    SELECT block_id, lon, lat, spend FROM $load_blocks
    UNION ALL BY NAME
    SELECT store, lon, lat, sales_area FROM $load_stores WHERE lon IS NOT NULL AND lat IS NOT NULL
), cells AS (
    SELECT cells_per_degree, floor(lon * cells_per_degree)::BIGINT AS cell_x,
           floor(lat * cells_per_degree)::BIGINT AS cell_y,
           count(block_id) AS block_count, round(coalesce(sum(spend), 0), 2) AS spend,
           count(store) AS store_count, round(coalesce(sum(sales_area), 0), 2) AS sales_area
    FROM (SELECT *, unnest([16, 64, 256]) AS cells_per_degree FROM things)
    GROUP BY ALL
)
SELECT *, CASE WHEN sales_area > 0 THEN spend / sales_area END AS spend_per_m2 FROM cells
