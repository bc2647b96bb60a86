WITH takings AS (
    SELECT store, city, store_format, sales_area, sum(capture) AS capture
    FROM $market_capture JOIN $load_stores USING (store) GROUP BY ALL
), sums AS (
    SELECT ['city_format', 'city', 'format', 'total'][grouping(city, store_format) + 1] AS grain, city, store_format,
           count(*) AS store_count, round(sum(capture), 2) AS capture,
           round(coalesce(sum(sales_area), 0), 2) AS sales_area
    FROM takings GROUP BY CUBE (city, store_format) HAVING count(*) > 0
)
SELECT *, capture / nullif(
           CASE grain WHEN 'city_format' THEN max(capture) FILTER (grain = 'city') OVER (PARTITION BY city)
                      ELSE max(capture) FILTER (grain = 'total') OVER () END, 0) AS market_share
FROM sums
