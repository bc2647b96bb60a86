WITH variants AS (
    SELECT *, factor * if(is_candidate, variant / 100, 1) * weight / nullif(distance_m, 0) AS pull
    FROM (SELECT *, unnest([50, 75, 100, 125, 150, 200]) AS variant FROM $model_pairs)
)
SELECT scenario_id, variant AS factor_pct, capture, capture_share FROM $variant_totals
