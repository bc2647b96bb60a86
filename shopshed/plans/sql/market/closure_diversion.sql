WITH pairs AS (
    SELECT *, sum(amount) OVER (PARTITION BY store) AS takings FROM $market_pairs
), after_closing AS (
    SELECT closed.store AS closed_store, rival.store AS gaining_store, closed.takings,
           rival.spend * rival.pull / sum(rival.pull) OVER (PARTITION BY closed.store, block_id) - rival.amount AS rise
    FROM pairs closed JOIN pairs rival USING (block_id)
    WHERE closed.store <> rival.store
)
SELECT closed_store, gaining_store, count(*) AS shared_blocks, round(sum(rise), 2) AS gain,
       sum(rise) / nullif(min(takings), 0) AS diversion
FROM after_closing GROUP BY ALL
