SELECT date_trunc('month', make_timestamp(epoch_us(paid_at)))::DATE AS month_start, zone_id, store,
       count(*) AS receipt_count, round(sum(amount), 2) AS takings
FROM (SELECT DISTINCT * FROM receipts) JOIN $load_blocks USING (block_id) SEMI JOIN $load_stores USING (store)
WHERE isfinite(amount)
GROUP BY ALL
