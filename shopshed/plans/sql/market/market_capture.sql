WITH sums AS (SELECT zone_id, store, count(*) AS block_count, sum(amount) AS amount FROM $market_pairs GROUP BY ALL)
SELECT zone_id, store, block_count, half_away(amount, 2) AS capture FROM sums
