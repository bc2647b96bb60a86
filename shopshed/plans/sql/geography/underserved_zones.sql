WITH sums AS (
    SELECT b.zone_id, count(*) AS block_count, round(coalesce(sum(b.spend), 0), 2) AS spend,
           count(u.block_id) AS unserved_blocks, round(coalesce(sum(u.spend), 0), 2) AS unserved_spend
    FROM $load_blocks b LEFT JOIN $unserved_blocks u USING (block_id)
    GROUP BY ALL
)
SELECT *, unserved_spend / nullif(spend, 0) AS unserved_share FROM sums
