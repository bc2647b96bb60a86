WITH corners AS (
    SELECT zone_id, zone_polygon, trim(unnest(points)) AS point, generate_subscripts(points, 1) AS place
    FROM (
        SELECT *, string_split(zone_polygon[10:-3], ',') AS points
        FROM (SELECT DISTINCT zone_id, zone_polygon FROM blocks)
        WHERE zone_id IS NOT NULL AND zone_polygon LIKE 'POLYGON((%))'
    )
), placed AS (
    SELECT zone_id, md5(zone_polygon) AS outline, place, number(first_part) AS x, number(second_part) AS y
    FROM (SELECT *, split_part(point, ' ', 1) AS first_part, point[len(first_part) + 1:] AS second_part FROM corners)
), sides AS (
    SELECT *, lead(x) OVER ring AS next_x, lead(y) OVER ring AS next_y
    FROM placed
    WINDOW ring AS (
        PARTITION BY zone_id, outline ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY count(*) OVER ring >= 4 AND bool_and(coalesce(abs(x) <= 180 AND abs(y) <= 90, false)) OVER ring
        AND first_value([x, y]) OVER ring = last_value([x, y]) OVER ring
), known AS $load_stores, inside AS (
    SELECT DISTINCT store, zone_id
    FROM known JOIN sides ON lat >= least(y, next_y) AND lat < greatest(y, next_y)
    WHERE lon < x + (next_x - x) * (lat - y) / (next_y - y)
    GROUP BY store, zone_id, outline
    HAVING count(*) % 2 = 1
)
SELECT store, zone_id, count(zone_id) OVER (PARTITION BY store)::INT AS zone_count
FROM known LEFT JOIN inside USING (store)
