WITH counts AS (
    SELECT 'blocks' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM $block_rows
    UNION ALL BY NAME
    SELECT 'store_zones' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM store_zones
    UNION ALL BY NAME
    SELECT 'stores' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (
        SELECT store, city, store_format, within(lon, 180) AS lon, within(lat, 90) AS lat,
               finite(sales_area) AS sales_area, finite(factor) AS factor
        FROM stores
    )
)
SELECT table_name, column_name, row_count, known_values
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE known_values)
