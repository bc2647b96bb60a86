WITH RECURSIVE links AS MATERIALIZED $load_store_links, neighbours AS MATERIALIZED (
    SELECT DISTINCT a.store, b.store AS other FROM links a JOIN links b USING (zone_id)
), reachable AS (
    SELECT store AS origin, store FROM $load_stores
    UNION
    SELECT origin, other FROM reachable JOIN neighbours USING (store) WHERE origin < other
), members AS (
    SELECT store, min(origin) AS market_id FROM reachable GROUP BY ALL
), sizes AS (
    SELECT market_id, count(*) AS zones, sum(spend) AS amount
    FROM (SELECT DISTINCT market_id, zone_id FROM members JOIN links USING (store)) JOIN $zone_values USING (zone_id)
    GROUP BY ALL
)
SELECT store, market_id, count(*) OVER (PARTITION BY market_id) AS store_count, coalesce(zones, 0) AS zone_count,
       round(coalesce(amount, 0), 2) AS spend
FROM members LEFT JOIN sizes USING (market_id)
