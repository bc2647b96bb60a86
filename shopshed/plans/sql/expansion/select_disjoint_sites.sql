-- Goes down the ranking one site at a time.
WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT scenario_id, r.capture, site_rank, list(zone_id) AS zones
    FROM $rank_sites r JOIN $demand_capture c USING (scenario_id, store)
    WHERE c.capture IS NOT NULL
    GROUP BY ALL
), walk AS (
    SELECT 0::BIGINT AS site_rank, false AS chosen, []::VARCHAR[] AS taken
    UNION ALL
    SELECT r.site_rank, NOT list_has_any(taken, zones), if(list_has_any(taken, zones), taken, taken || zones)
    FROM walk JOIN ranked r ON r.site_rank = walk.site_rank + 1
), decided AS (
    SELECT * FROM ranked JOIN walk USING (site_rank)
)
SELECT a.scenario_id, a.capture, a.site_rank, a.chosen, arg_min(b.scenario_id, b.site_rank) AS blocked_by
FROM decided a LEFT JOIN decided b ON b.chosen AND NOT a.chosen AND list_has_any(a.zones, b.zones)
GROUP BY ALL
