WITH candidates AS (
    SELECT scenario_id, store, true AS is_candidate, lon, lat, sales_area FROM $load_sites WHERE store IS NOT NULL
), rivals AS (
    SELECT DISTINCT scenario_id, store, false AS is_candidate, lon, lat, sales_area
    FROM weights JOIN $load_stores USING (store) ANTI JOIN candidates USING (scenario_id, store)
    WHERE scenario_id IS NOT NULL
)
SELECT * FROM (FROM candidates UNION ALL FROM rivals) LEFT JOIN $settled_factors USING (scenario_id, store)
