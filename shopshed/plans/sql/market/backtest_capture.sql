WITH observed AS (
    SELECT zone_id, store, count(*) AS bought, sum(amount) AS paid
    FROM $purchase_rows JOIN $load_blocks USING (block_id) SEMI JOIN $load_stores USING (store)
    GROUP BY ALL
)
SELECT zone_id, store, coalesce(bought, 0) AS purchases, coalesce(capture, 0) / sum(capture) OVER zone AS model_share,
       coalesce(paid, 0) / sum(paid) OVER zone AS observed_share
FROM $market_capture FULL JOIN observed USING (zone_id, store)
WINDOW zone AS (PARTITION BY zone_id)
QUALIFY sum(capture) OVER zone > 0 AND sum(bought) OVER zone > 0
