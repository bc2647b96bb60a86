-- The candidate's capture in each variant that does not fail, for the ranked scenarios.
WITH sums AS (
    SELECT scenario_id, variant, round(sum(capture) FILTER (is_candidate), 2) AS own, round(sum(capture), 2) AS whole
    FROM $split_spend
    WHERE NOT failed AND scenario_id IN (SELECT scenario_id FROM $rank_sites)
    GROUP BY ALL
)
SELECT scenario_id, variant, own AS capture, CASE WHEN whole > 0 THEN own / whole END AS capture_share FROM sums
