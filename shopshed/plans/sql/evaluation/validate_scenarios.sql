WITH accepted AS $load_sites, known AS $scenario_stores, split AS $saved_split, findings AS (
    SELECT scenario_id, 'no_site' AS problem, '' AS offender FROM weights ANTI JOIN accepted USING (scenario_id)
    UNION SELECT scenario_id, 'unnamed_site', '' FROM accepted WHERE store IS NULL
    UNION SELECT scenario_id, 'unknown_store', store FROM weights ANTI JOIN known USING (scenario_id, store)
    UNION SELECT scenario_id, 'unplaced_store', store FROM weights JOIN known USING (scenario_id, store)
          WHERE lon IS NULL OR lat IS NULL
    UNION SELECT scenario_id, 'no_factor', store FROM weights JOIN known USING (scenario_id, store) WHERE factor IS NULL
    UNION SELECT scenario_id, 'unknown_zone', zone_id FROM weights ANTI JOIN blocks USING (zone_id)
    UNION SELECT scenario_id, 'unknown_block', block_id FROM block_filter ANTI JOIN blocks USING (block_id)
    UNION SELECT scenario_id, 'zero_distance', block_id FROM split WHERE distance_m = 0
    UNION SELECT scenario_id, 'zero_pull', block_id FROM split WHERE total = 0
)
SELECT scenario_id, problem, count(*) AS offenders
FROM findings
WHERE offender IS NOT NULL AND scenario_id IN (SELECT scenario_id FROM weights)
GROUP BY ALL
