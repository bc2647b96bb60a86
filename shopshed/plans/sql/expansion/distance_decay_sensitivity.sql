WITH variants AS (
    SELECT *, factor * weight / nullif(distance_m, 0) ** variant AS pull
    FROM (SELECT *, unnest([0.5, 1, 1.5, 2])::DOUBLE AS variant FROM $model_pairs)
)
SELECT scenario_id, variant AS exponent, capture,
       row_number() OVER (PARTITION BY variant ORDER BY capture DESC, scenario_id) AS site_rank
FROM $variant_totals
