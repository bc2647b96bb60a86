-- Each month becomes a market of its own, by putting the month before every id.
WITH revisions AS $revision_rows, months AS (
    SELECT list(DISTINCT month_start) AS starts FROM revisions
), states AS (
    SELECT *, unnest((SELECT starts FROM months)) AS month FROM (FROM revisions UNION ALL BY NAME FROM $load_blocks)
), month_blocks AS (
    SELECT month || block_id AS block_id, month || zone_id AS zone_id, city, lon, lat, spend
    FROM states
    WHERE states.block_id IS NOT NULL AND coalesce(month_start <= month, true)
    QUALIFY retired IS NOT TRUE AND 1 = row_number() OVER (
        PARTITION BY month, states.block_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC
    )
), month_sites AS (
    SELECT *, unnest((SELECT starts FROM months)) AS month FROM sites
), month_weights AS (
    SELECT *, unnest((SELECT starts FROM months)) AS month FROM weights
), month_factors AS (
    SELECT *, unnest((SELECT starts FROM months)) AS month FROM factors
), month_filter AS (
    SELECT *, unnest((SELECT starts FROM months)) AS month FROM block_filter
), ranked AS (
    WITH blocks AS (FROM month_blocks),
         sites AS (SELECT * REPLACE (month || scenario_id AS scenario_id) FROM month_sites),
         factors AS (SELECT * REPLACE (month || scenario_id AS scenario_id) FROM month_factors),
         weights AS (
             SELECT month || scenario_id AS scenario_id, month || zone_id AS zone_id, store, weight FROM month_weights
         ),
         block_filter AS (SELECT month || scenario_id AS scenario_id, month || block_id AS block_id FROM month_filter)
    SELECT scenario_id[11:] AS scenario_id, scenario_id[:10]::DATE AS month_start, capture, capture_share
    FROM $rank_sites
)
SELECT *, round(capture - lag(capture) OVER (PARTITION BY scenario_id ORDER BY month_start), 2) AS capture_change
FROM ranked
