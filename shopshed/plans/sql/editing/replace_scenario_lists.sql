WITH imported AS (
    SELECT sheet AS table_name, scenario_id, entry, factor FROM $import_list_sheets
), saved AS (
    SELECT 'factors' AS table_name, scenario_id, store AS entry, finite(factor) AS factor FROM factors
    UNION ALL SELECT 'block_filter', scenario_id, block_id, NULL FROM block_filter
    UNION ALL SELECT 'formats', scenario_id, store_format, NULL FROM formats
)
SELECT * FROM saved ANTI JOIN imported USING (table_name, scenario_id)
UNION ALL
SELECT * FROM imported
