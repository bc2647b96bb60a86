SELECT scenario_id, store, min(factor) AS factor
FROM factors
WHERE scenario_id IS NOT NULL AND isfinite(factor)
GROUP BY ALL
HAVING count(DISTINCT factor) = 1
