WITH single AS (
    SELECT * FROM (SELECT DISTINCT * FROM $block_rows) QUALIFY count(*) OVER (PARTITION BY block_id) = 1
)
SELECT * FROM single
WHERE block_id IS NOT NULL AND zone_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND coalesce(spend, 0) >= 0
