WITH variants AS (SELECT *, 0 AS variant, factor * weight / nullif(distance_m, 0) AS pull FROM $model_pairs)
SELECT * FROM $split_spend
