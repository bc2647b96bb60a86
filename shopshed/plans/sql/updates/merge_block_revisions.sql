WITH newest AS (
    SELECT * FROM $revision_rows
    WHERE block_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT block_id, zone_id, city, lon, lat, spend, revision_id FROM newest WHERE retired IS NOT TRUE
UNION ALL
SELECT *, NULL FROM $load_blocks ANTI JOIN newest USING (block_id)
