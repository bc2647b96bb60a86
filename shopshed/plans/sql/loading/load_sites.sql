WITH different AS (
    SELECT DISTINCT scenario_id, store, within(lon, 180) AS lon, within(lat, 90) AS lat,
           finite(sales_area) AS sales_area, finite(radius_km) AS radius_km
    FROM sites
)
SELECT * FROM different WHERE scenario_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY scenario_id) = 1
