WITH available AS (
    SELECT scenario_id, zone_id, count(*) AS block_rows, round(coalesce(sum(spend), 0), 2) AS spend
    FROM $effective_blocks GROUP BY ALL
), handed_out AS (
    SELECT scenario_id, zone_id, sum(capture) AS amount FROM $block_capture GROUP BY ALL
)
SELECT available.*, round(coalesce(amount, 0), 2) AS allocated, allocated / nullif(spend, 0) AS allocated_share
FROM available LEFT JOIN handed_out USING (scenario_id, zone_id)
