WITH shares AS (
    SELECT *, capture / sum(capture) OVER (PARTITION BY zone_id) AS share
    FROM $market_capture QUALIFY sum(capture) OVER (PARTITION BY zone_id) > 0
)
SELECT zone_id, count(*) AS store_count, sum(share * share) AS hhi,
       list(store ORDER BY capture DESC, store)[1] AS leader, max(share) AS leader_share,
       list(store ORDER BY capture DESC, store)[2] AS runner_up
FROM shares GROUP BY zone_id
