-- Splits the spend over the rows of "variants": model pairs with a "variant" and a "pull".
WITH totals AS (
    SELECT scenario_id, variant, block_id, sum(pull) AS total FROM variants GROUP BY ALL
), amounts AS (
    SELECT *, spend * pull / nullif(total, 0) AS amount
    FROM variants JOIN totals USING (scenario_id, variant, block_id)
)
SELECT * EXCLUDE (amount), half_away(amount, 2) AS capture,
       count(*) FILTER (distance_m = 0 OR total = 0) OVER (PARTITION BY scenario_id, variant) > 0 AS failed
FROM amounts
