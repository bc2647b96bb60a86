WITH RECURSIVE unserved AS MATERIALIZED $unserved_blocks, neighbours AS MATERIALIZED (
    SELECT a.block_id, b.block_id AS other
    FROM unserved a JOIN unserved b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
    WHERE metres(a.lon, a.lat, b.lon, b.lat) < 150
), reachable AS (
    SELECT block_id AS origin, block_id FROM unserved
    UNION
    SELECT origin, other FROM reachable JOIN neighbours USING (block_id) WHERE origin < other
)
SELECT block_id, cluster_id, count(*) OVER pocket AS cluster_blocks,
       round(coalesce(sum(spend) OVER pocket, 0), 2) AS cluster_spend
FROM (SELECT block_id, min(origin) AS cluster_id FROM reachable GROUP BY ALL) JOIN unserved USING (block_id)
WINDOW pocket AS (PARTITION BY cluster_id)
