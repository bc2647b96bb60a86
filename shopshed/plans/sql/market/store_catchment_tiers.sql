WITH running AS (
    SELECT *, row_number() OVER best_first::INT AS zone_rank, sum(cents) OVER best_first AS so_far,
           sum(cents) OVER (PARTITION BY store) AS total
    FROM (SELECT *, round(capture * 100)::HUGEINT AS cents FROM $market_capture WHERE capture > 0)
    WINDOW best_first AS (PARTITION BY store ORDER BY capture DESC, zone_id)
)
SELECT store, zone_id, capture, zone_rank, so_far / total AS cumulative_share,
       CASE WHEN (so_far - cents) * 100 < total * 60 THEN 'primary'
            WHEN (so_far - cents) * 100 < total * 85 THEN 'secondary'
            ELSE 'fringe' END AS tier
FROM running
