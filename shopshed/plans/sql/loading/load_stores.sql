WITH different AS (
    SELECT DISTINCT store, city, store_format, within(lon, 180) AS lon, within(lat, 90) AS lat,
           finite(sales_area) AS sales_area, finite(factor) AS factor
    FROM stores
)
SELECT * FROM different WHERE store IS NOT NULL QUALIFY count(*) OVER (PARTITION BY store) = 1
