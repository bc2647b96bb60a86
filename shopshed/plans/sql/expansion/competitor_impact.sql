WITH variants AS (
    SELECT *, 0 AS variant, factor * weight / nullif(distance_m, 0) AS pull FROM $model_pairs WHERE NOT is_candidate
), without_candidate AS (
    SELECT scenario_id, store, round(coalesce(sum(capture), 0), 2) AS capture_before FROM $split_spend GROUP BY ALL
), with_candidate AS (
    SELECT scenario_id, store, round(sum(capture), 2) AS capture_after FROM $block_capture GROUP BY ALL
)
SELECT scenario_id, store, store_format, capture_before, capture_after, round(capture_before - capture_after, 2) AS loss
FROM without_candidate JOIN with_candidate USING (scenario_id, store) JOIN $load_stores USING (store)
WHERE capture_after IS NOT NULL AND scenario_id IN (SELECT scenario_id FROM $rank_sites)
