WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT block_id, store, factor AS default_factor, distance_m,
           sum(count(receipt_id)) OVER (PARTITION BY block_id) AS bought,
           sum(count(receipt_id)) OVER (PARTITION BY store)::BIGINT AS observed
    FROM $market_pairs LEFT JOIN $purchase_rows USING (block_id, store)
    GROUP BY block_id, store, factor, distance_m
), steps AS (
    SELECT DISTINCT -1 AS step, store, default_factor, observed, NULL::DOUBLE AS balanced_factor,
           NULL::DOUBLE AS expected, default_factor AS next_factor
    FROM pairs
    UNION ALL
    SELECT step + 1, store, default_factor, observed, factor, sum(bought * share),
           factor * (observed + 1) / (sum(bought * share) + 1)
    FROM (
        SELECT pairs.*, step, next_factor AS factor,
               next_factor / distance_m / sum(next_factor / distance_m) OVER (PARTITION BY block_id) AS share
        FROM steps JOIN pairs USING (store) WHERE step < 20
    )
    GROUP BY step, store, default_factor, observed, factor
)
SELECT store, default_factor, observed, balanced_factor, expected FROM steps WHERE step = 20
